"""Models trained on the catalog. Each holds out part of the data for evaluation.

Per-product and per-customer values are stored as tables and joined, so no model has to fit in memory.
"""
