"""Whitespace helpers for dump text. Spark's built-in ``trim`` and ``\\s`` match fewer characters."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_extract_all

# All Latin-1 whitespace characters, from tab to no-break space.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def tokens(text: Column | str) -> Column:
    """Tokenize ``text`` on whitespace. Avoids ``split``, which recompiles its regex for every row."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)
