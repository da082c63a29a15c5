"""Ingestion of dump text into catalog rows: line parsing, record validation, normalization and audits."""
