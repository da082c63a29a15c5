"""General-purpose DataFrame operators that handle data skew."""
