"""Catalog maintenance jobs: constraint checks, feed upserts, cascading deletes and derived tables.

A job that changes tables takes a ``Store`` and returns the version that it published.
"""
