"""Product catalog and customer review analytics on Spark."""

__version__ = "0.1.0"
