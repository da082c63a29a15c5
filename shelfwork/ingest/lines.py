"""Classify and parse individual dump lines. A record looks like this::

    Id:   7
    ASIN: 000000001X
      title: Rivers
      group: Book
      salesrank: 500
      similar: 2  0000000002  0000000003
      categories: 1
       |Books[1]|Nature[2]|Rivers[3]
      reviews: total: 1  downloaded: 1  avg rating: 5
        2001-7-4  customer: C1  rating: 5  votes:  10  helpful:   9

Malformed input never raises an error: values that cannot be parsed become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    rlike,
    when,
)

from shelfwork.functions.text import WHITESPACE, strip, tokens

# The first matching rule sets the kind, so a title containing "discontinued product" is still classified as a title.
_KIND = """CASE
    WHEN text = '' THEN NULL
    WHEN text LIKE 'Id:%' THEN 'id'
    WHEN text LIKE 'ASIN:%' THEN 'asin'
    WHEN text LIKE 'title:%' THEN 'title'
    WHEN text LIKE 'group:%' THEN 'group'
    WHEN text LIKE 'salesrank:%' THEN 'rank'
    WHEN text LIKE 'similar:%' THEN 'similar'
    WHEN text LIKE '|%' THEN 'path'
    WHEN text RLIKE '^[0-9]{4}-[0-9]{1,2}-[0-9]' THEN 'review'
    WHEN text LIKE '%discontinued product%' THEN 'discontinued'
    WHEN text LIKE 'categories:%' THEN 'path_count'
    WHEN text LIKE 'reviews:%' THEN 'review_count'
    ELSE 'other'
END"""

# Matches a pipe, a non-blank name, and the last bracketed number before the next pipe.
_SEGMENT = rf"\|[{WHITESPACE}]*+([^|]*[^|{WHITESPACE}])[{WHITESPACE}]*\[([0-9]+)\]"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` (null if blank) and its parsed fields.

    Review lines populate the review columns; all other lines keep their stripped ``text``. Path lines also get
    ``leaf_id``, the id of the last segment, which is null if there are no segments or any id exceeds 32 bits.
    """
    classified = lines.withColumn("text", strip("line")).selectExpr(
        "*", f"{_KIND} AS kind"
    )
    tokenized = classified.withColumns(
        {
            "words": when(expr("kind = 'review'"), tokens("text")),
            "leaf_id": when(expr("kind = 'path'"), _leaf_id("text")),
        }
    )
    return tokenized.selectExpr(
        *lines.columns,
        "kind",
        "if(kind = 'review', NULL, text) AS text",
        "leaf_id",
        f"{_date('get(words, 0)')} AS review_date",
        "get(words, 2) AS customer_id",
        f"{_integer('get(words, 4)')} AS rating",
        f"{_integer('get(words, 6)')} AS votes",
        f"{_integer('get(words, 8)')} AS helpful",
    )


def segment_ids(path_column: str) -> Column:
    """Extract the category ids from a path line, root first. Ids that exceed 32 bits become null."""
    return (
        regexp_extract_all(path_column, lit(_SEGMENT), 2)
        .try_cast("array<int>")
        .cast("array<bigint>")
    )


def segment_names(path_column: str) -> Column:
    """Extract the category names from a path line, in the same order as ``segment_ids``."""
    return regexp_extract_all(path_column, lit(_SEGMENT), 1)


def _leaf_id(path_column: str) -> Column:
    """Extract the leaf category id, checking all segments for overflow only if an id has ten or more digits.

    ``array_contains`` never finds -1, so it returns null exactly when an id is null. A higher-order function
    would disable whole-stage codegen for the scan.
    """
    all_ids_in_range = (
        ~rlike(path_column, lit(r"\[[0-9]{10}"))
        | array_contains(segment_ids(path_column), -1).isNotNull()
    )
    return when(
        all_ids_in_range,
        regexp_extract(path_column, f"(?s)^.*{_SEGMENT}", 2).try_cast("bigint"),
    )


def _date(token: str) -> str:
    """Return SQL that parses ``token`` as a date. A plain cast would also accept a trailing time or year 0."""
    return f"if({token} RLIKE '^(?!0000)[0-9]{{4}}(-[0-9]{{1,2}}){{2}}$', try_cast({token} AS date), NULL)"


def _integer(token: str) -> str:
    """Return SQL that parses ``token`` as an int. A plain cast would also accept surrounding control characters."""
    return f"if({token} RLIKE '^[+-]?[0-9]+$', try_cast({token} AS int), NULL)"
