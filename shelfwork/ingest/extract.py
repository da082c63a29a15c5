"""Extract flat or nested rows from a dump's valid records, without deduplication."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwork.ingest.dump import RECORD_KEY, Dump
from shelfwork.ingest.lines import segment_ids, segment_names
from shelfwork.operators.joins import prefilter_by_keys
from shelfwork.schema import PRODUCT_FIELDS, REVIEW_FIELDS

ParentScope = Literal["record", "path"]


def record_index(records: DataFrame) -> DataFrame:
    """Return each record's position, keys and non-blank line count, regardless of status."""
    return records.selectExpr(
        *RECORD_KEY,
        "source_id",
        "asin",
        "int(n_lines) AS n_lines",
        "status = 'discontinued' AS discontinued",
    )


def drop_discontinued(records: DataFrame) -> DataFrame:
    """Filter out discontinued products, keeping both valid and invalid records."""
    return records.filter("status != 'discontinued'")


def product_stats(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and each record's statistics, computed from its lines rather than its declared totals."""
    return records.selectExpr(
        *columns,
        "int(n_category_paths) AS n_category_paths",
        "int(n_reviews) AS n_reviews",
        "int(n_low_reviews) AS n_low_reviews",
        "avg_rating",
    )


def similar_mentions(dump: Dump) -> DataFrame:
    """Return one row per ASIN on a record's ``similar:`` line, numbered from 1."""
    mentions = dump.sound_records.selectExpr(
        *RECORD_KEY, "asin", "posexplode(similar_asins) AS (index, similar_asin)"
    )
    return mentions.selectExpr(
        *RECORD_KEY, "asin", "index + 1 AS mention_no", "similar_asin"
    )


def review_lines(
    dump: Dump, records: DataFrame | None = None, *header_columns: str
) -> DataFrame:
    """Return the review lines of ``records`` (default: valid records), numbered from 1 within each record."""
    records = dump.sound_records if records is None else records
    lines = dump.lines_of(records, "asin", "reviews_before", *header_columns).filter(
        "kind = 'review'"
    )
    return lines.selectExpr(
        *RECORD_KEY,
        "review_seq - reviews_before AS review_no",
        *REVIEW_FIELDS,
        *header_columns,
    )


def path_lines(dump: Dump) -> DataFrame:
    """Return one row per category path, numbered within its record (``path_no``) and its file (``path_seq``)."""
    lines = dump.lines_of(dump.sound_records, "asin", "paths_before").filter(
        "kind = 'path'"
    )
    return lines.selectExpr(
        *RECORD_KEY,
        "asin",
        "int(path_seq - paths_before) AS path_no",
        "path_seq",
        "text",
        "leaf_id",
    )


def path_segments(paths: DataFrame) -> DataFrame:
    """Explode each path into one row per segment, with its ``depth``, id, name and parent id within the path."""
    exploded = paths.withColumns(
        {"ids": segment_ids("text"), "names": segment_names("text")}
    ).selectExpr("*", "posexplode(arrays_zip(ids, names)) AS (index, segment)")
    return exploded.selectExpr(
        *(name for name in paths.columns if name not in ("text", "leaf_id")),
        "index + 1 AS depth",
        "segment.ids AS category_id",
        "segment.names AS name",
        "get(ids, index - 1) AS path_parent_id",
    )


def with_parent_ids(
    dump: Dump, segments: DataFrame, parent_scope: ParentScope = "record"
) -> DataFrame:
    """Add a ``parent_id`` column holding the id of the preceding segment.

    With ``record`` scope, the parent of a path's root is the leaf of the previous path in the same record.
    This matches how existing catalogs were loaded. With ``path`` scope, a root has no parent.
    """
    if parent_scope == "path":
        return segments.selectExpr("*", "path_parent_id AS parent_id")
    if parent_scope != "record":
        raise ValueError(f"parent_scope is 'record' or 'path', not {parent_scope!r}")
    previous_leaves = dump.lines.filter("kind = 'path'").selectExpr(
        *RECORD_KEY, "path_seq + 1 AS path_seq", "leaf_id AS leaf_before"
    )
    path_key = [*RECORD_KEY, "path_seq"]
    return segments.join(
        prefilter_by_keys(previous_leaves, segments.select(path_key)), path_key, "left"
    ).selectExpr(
        *segments.columns, "coalesce(path_parent_id, leaf_before) AS parent_id"
    )


def leaf_categories(dump: Dump) -> DataFrame:
    """Return each path's leaf category, which is the category the product is linked to."""
    return path_lines(dump).selectExpr(
        *RECORD_KEY, "asin", "path_no", "leaf_id AS category_id"
    )


def nested_products(dump: Dump) -> DataFrame:
    """Return one nested row per valid record, with its similar ASINs, paths and reviews in source order.

    This is the only output that requires a whole record to fit in a single row; no load depends on it.
    """
    details = (
        dump.lines_of(dump.sound_records)
        .filter("kind IN ('path', 'review')")
        .withColumns(
            {"category_id": segment_ids("text"), "name": segment_names("text")}
        )
        .selectExpr(
            *RECORD_KEY,
            "if(kind = 'path', struct(line_no, arrays_zip(category_id, name) AS item), NULL) AS path",
            "if(kind = 'review', struct(line_no, struct(review_date, customer_id, rating, votes, helpful) AS item),"
            " NULL) AS review",
        )
        .groupBy(*RECORD_KEY)
        .agg(
            expr("sort_array(collect_list(path)).item AS category_paths"),
            expr("sort_array(collect_list(review)).item AS reviews"),
        )
    )
    return dump.sound_records.join(details, list(RECORD_KEY), "left").selectExpr(
        *RECORD_KEY,
        "asin",
        *PRODUCT_FIELDS,
        "similar_asins",
        "coalesce(category_paths, array()) AS category_paths",
        "coalesce(reviews, array()) AS reviews",
    )
