"""End-to-end pipelines: full loads, incremental loads and the report export."""
