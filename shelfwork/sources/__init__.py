"""Readers and writers for text dumps, versioned Parquet tables and CSV reports."""
