"""The seven standard reports and their catalog-wide variants.

Every sort defines a total order, so results are deterministic. Nulls sort as larger than any other value.
"""
