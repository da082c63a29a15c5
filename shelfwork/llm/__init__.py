"""Text corpus preparation for language-model training: filtering, deduplication, scoring, packing and archiving.

Each operator reads only the columns it names, so extra input columns never collide with its own.
"""
