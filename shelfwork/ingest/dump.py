"""Split a dump into records and validate them.

A record is never collected into a single row, since a best seller can account for a large share of the dump.
Its lines remain separate rows tagged with the record number, and its header is aggregated from them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, col, expr, get, when

from shelfwork.functions.reviews import IS_LOW
from shelfwork.functions.text import strip, tokens
from shelfwork.ingest.lines import parse_lines
from shelfwork.operators.joins import spread_join
from shelfwork.operators.numbering import EVERY_ROW, running_counts
from shelfwork.operators.scratch import materialize
from shelfwork.schema import MAX_GROUP_LENGTH, MAX_KEY_LENGTH

RECORD_KEY = ("file_name", "record_no")

# Lines are joined to their record header in buckets of this size, so large records are spread across tasks.
LINES_PER_STRETCH = 50_000

# Validation rules: each rejection reason maps to a SQL predicate on the record header.
FAULTS = {
    "missing_field": "source_id IS NULL OR asin IS NULL OR title IS NULL OR group_name IS NULL",
    "too_long": (
        f"greatest(length(asin), longest_customer) > {MAX_KEY_LENGTH} OR length(group_name) > {MAX_GROUP_LENGTH}"
    ),
    "bad_rank": "rank_digits IS NOT NULL AND sales_rank IS NULL",
    "bad_path": "n_bad_paths > 0",
    "bad_review": "n_whole_reviews < n_reviews",
    "self_similar": "array_contains(similar_asins, asin)",
}

# Line kinds expected once per record. If there are duplicates, the last occurrence is used.
_FIELD_KINDS = (
    "id",
    "asin",
    "title",
    "group",
    "rank",
    "similar",
    "path_count",
    "review_count",
)

# Per-record offsets and statistics. The ``_seq`` columns are running counts of one line kind within a file.
_RECORD_TOTALS = {
    "block": "min(block)",
    "first_line": "min(line_no)",
    "last_line": "max(line_no)",
    "paths_before": "min(path_seq)",
    "reviews_before": "min(review_seq)",
    "n_lines": "count(kind)",
    "n_category_paths": "count_if(kind = 'path')",
    "n_reviews": "count_if(kind = 'review')",
    "n_low_reviews": f"count_if({IS_LOW})",
    "avg_rating": "try_divide(sum(rating), count(rating))",
}

_FAULT_EVIDENCE = {
    "discontinued": "any(kind = 'discontinued')",
    "longest_customer": "max(length(customer_id))",
    "n_bad_paths": "count_if(kind = 'path' AND leaf_id IS NULL)",
    "n_whole_reviews": "count(review_date, rating, votes, helpful)",
}


@dataclass(frozen=True)
class Dump:
    """A parsed dump: its ``lines``, and one row per record in ``records``, with ``RECORD_KEY`` as the join key.

    A record's ``status`` is ``discontinued``, ``faulty`` (invalid, see its ``faults``) or ``sound`` (valid).
    """

    lines: DataFrame
    records: DataFrame

    @property
    def sound_records(self) -> DataFrame:
        """Valid records that are eligible for loading."""
        return self.records.filter("status = 'sound'")

    @property
    def faulty_records(self) -> DataFrame:
        """Invalid records that a load must reject or quarantine."""
        return self.records.filter("status = 'faulty'")

    def lines_of(self, records: DataFrame, *header_columns: str) -> DataFrame:
        """Return the lines of ``records``, each joined with its record's ``header_columns``."""
        record_buckets = records.selectExpr(
            *RECORD_KEY,
            *header_columns,
            f"explode(sequence(first_line div {LINES_PER_STRETCH}, last_line div {LINES_PER_STRETCH})) AS stretch",
        )
        lines = self.lines.selectExpr(
            "*", f"line_no div {LINES_PER_STRETCH} AS stretch"
        )
        return lines.join(record_buckets, [*RECORD_KEY, "stretch"]).drop("stretch")

    def without_files(self, files: DataFrame) -> Dump:
        """Return a copy of this dump that excludes records whose ``file_name`` is in ``files``."""
        remaining_records = spread_join(
            self.records, materialize(files), "file_name", "left_anti", by="record_no"
        )
        return replace(self, records=remaining_records)


def parse_dump(lines: DataFrame, keep_raw_lines: bool = False) -> Dump:
    """Parse the lines from ``shelfwork.sources.dump_files``, scanning the text only once.

    A record runs from an ``Id:`` line to the next one or the end of its file, and anything before a
    file's first record is skipped. ``keep_raw_lines`` retains the raw ``line`` column for quarantine output.
    """
    parsed = parse_lines(lines) if keep_raw_lines else parse_lines(lines).drop("line")
    numbered = running_counts(
        parsed,
        ["file_name"],
        line_no=EVERY_ROW,
        record_no="kind = 'id'",
        path_seq="kind = 'path'",
        review_seq="kind = 'review'",
    ).filter("record_no > 0")
    headers = _extract_header_fields(numbered).join(
        _aggregate_record_totals(numbered), list(RECORD_KEY)
    )
    return Dump(numbered, materialize(_validate_records(headers)))


def _aggregate_record_totals(lines: DataFrame) -> DataFrame:
    """Compute per-record totals separately from the string aggregates, which would force a sort of all lines."""
    aggregates = _RECORD_TOTALS | _FAULT_EVIDENCE
    return lines.groupBy(*RECORD_KEY).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def _extract_header_fields(lines: DataFrame) -> DataFrame:
    last_lines = (
        lines.filter(col("kind").isin(*_FIELD_KINDS))
        .groupBy(*RECORD_KEY)
        .agg(
            *(
                expr(f"max_by(text, if(kind = '{kind}', line_no, NULL)) AS {kind}_line")
                for kind in _FIELD_KINDS
            )
        )
    )
    similar_tokens = tokens("similar_line")
    rank_text = _extract_field_value("rank_line")
    return last_lines.withColumns(
        {
            "source_id": get(tokens("id_line"), 1),
            "asin": get(tokens("asin_line"), 1),
            "title": _extract_field_value("title_line"),
            "group_name": _extract_field_value("group_line"),
            "rank_digits": when(rank_text.rlike(r"\A[0-9]+\z"), rank_text),
            "similar_asins": coalesce(
                F.slice(similar_tokens, 3, array_size(similar_tokens)), array()
            ),
        }
    ).selectExpr("*", "try_cast(rank_digits AS int) AS sales_rank")


def _extract_field_value(line_column: str) -> Column:
    return strip(expr(f"substr({line_column}, instr({line_column}, ':') + 1)"))


def _validate_records(headers: DataFrame) -> DataFrame:
    checks_sql = ", ".join(
        f"if({condition}, '{fault}', '')" for fault, condition in FAULTS.items()
    )
    return headers.selectExpr(
        "*", f"array_remove(array({checks_sql}), '') AS faults"
    ).selectExpr(
        *RECORD_KEY,
        "CASE WHEN discontinued THEN 'discontinued' WHEN size(faults) > 0 THEN 'faulty' ELSE 'sound' END AS status",
        "faults",
        "source_id",
        "asin",
        "title",
        "group_name",
        "sales_rank",
        "similar_asins",
        "similar_line",
        "path_count_line",
        "review_count_line",
        *_RECORD_TOTALS,
    )
