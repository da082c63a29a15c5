"""Normalize the valid records of a dump into the five catalog tables.

Source order is by file name, then by line. It determines id assignment and deduplication: when a
product or category appears more than once, the first occurrence is kept.
"""

from pyspark.sql import DataFrame

from shelfwork.ingest import extract
from shelfwork.ingest.dump import Dump
from shelfwork.ingest.extract import ParentScope
from shelfwork.operators.joins import spread_join
from shelfwork.operators.numbering import running_totals
from shelfwork.operators.ranking import first_per_key
from shelfwork.operators.scratch import materialize
from shelfwork.schema import PRODUCT_FIELDS, REVIEW_FIELDS


def record_tables(dump: Dump) -> dict[str, DataFrame]:
    """Build ``product`` and ``review`` for a full load of this dump, computing record offsets only once."""
    records = materialize(with_record_offsets(dump))
    return {"product": products(records), "review": reviews(dump, records)}


def category_tables(
    dump: Dump, parent_scope: ParentScope = "record"
) -> dict[str, DataFrame]:
    """Build ``category`` and ``product_category`` for a full load, extracting the path lines only once."""
    paths = materialize(extract.path_lines(dump))
    return {
        "category": categories(dump, parent_scope, paths),
        "product_category": category_links(paths),
    }


def edge_tables(dump: Dump) -> dict[str, DataFrame]:
    """Build ``product_similar`` and ``pending_similar`` for a full load, resolving targets in a single join."""
    targets = _distinct_asins(dump).selectExpr(
        "asin AS similar_asin", "true AS resolves"
    )
    edges = materialize(
        spread_join(listed_similar(dump), targets, "similar_asin", "left", by="asin")
    )
    return {
        "product_similar": edges.filter("resolves").select("asin", "similar_asin"),
        "pending_similar": edges.filter("resolves IS NULL").select(
            "asin", "similar_asin"
        ),
    }


def with_record_offsets(dump: Dump) -> DataFrame:
    """Return the valid records with running counts of the preceding valid records and their reviews."""
    offset_exprs = {"n_earlier_records": "1", "n_earlier_reviews": "n_reviews"}
    records = dump.sound_records.drop(
        "similar_asins", "similar_line", "path_count_line", "review_count_line"
    )
    return running_totals(
        records, ["file_name", "block"], ["record_no"], **offset_exprs
    )


def assign_product_ids(records: DataFrame, last_id: int = 0) -> DataFrame:
    """Convert each record from ``with_record_offsets`` to a product row, with ids starting after ``last_id``."""
    return extract.product_stats(
        records,
        f"{last_id} + n_earlier_records + 1 AS product_id",
        "asin",
        *PRODUCT_FIELDS,
    )


def products(records: DataFrame, last_id: int = 0) -> DataFrame:
    """Keep the first record per asin from ``with_record_offsets``. Duplicates consume ids, so ids have gaps."""
    return first_per_key(assign_product_ids(records, last_id), ["asin"], ["product_id"])


def reviews(dump: Dump, records: DataFrame, last_id: int = 0) -> DataFrame:
    """Return all reviews of the records from ``with_record_offsets``, with consecutive ids after ``last_id``."""
    lines = extract.review_lines(dump, records, "n_earlier_reviews")
    return lines.selectExpr(
        f"{last_id} + n_earlier_reviews + review_no AS review_id", *REVIEW_FIELDS
    )


def categories(
    dump: Dump, parent_scope: ParentScope = "record", paths: DataFrame | None = None
) -> DataFrame:
    """Return each category with the name and parent from its first occurrence, which prevents cycles."""
    return get_first_category_occurrences(dump, parent_scope, paths).select(
        "category_id", "name", "parent_id"
    )


def get_first_category_occurrences(
    dump: Dump, parent_scope: ParentScope = "record", paths: DataFrame | None = None
) -> DataFrame:
    """Return the first path segment for each category, with its parent. ``paths`` are the dump's path lines."""
    paths = extract.path_lines(dump) if paths is None else paths
    # Products share few distinct paths, so deduplicate the paths before splitting them into segments.
    distinct_paths = first_per_key(
        paths.drop("asin"), ["text"], ["file_name", "path_seq"]
    )
    first_segments = first_per_key(
        extract.path_segments(distinct_paths),
        ["category_id"],
        ["file_name", "path_seq", "depth"],
    )
    return extract.with_parent_ids(dump, materialize(first_segments), parent_scope)


def category_links(paths: DataFrame) -> DataFrame:
    """Return the distinct links between products and the leaf categories of their paths."""
    return paths.selectExpr("asin", "leaf_id AS category_id").distinct()


def similar_edges(dump: Dump) -> DataFrame:
    """Return the distinct similar-product edges whose target has a valid record anywhere in the dump."""
    return resolvable_similar(listed_similar(dump), _distinct_asins(dump))


def listed_similar(dump: Dump) -> DataFrame:
    """Return the distinct similar-product edges in the dump, whether or not their targets exist."""
    return extract.similar_mentions(dump).select("asin", "similar_asin").distinct()


def resolvable_similar(edges: DataFrame, product_df: DataFrame) -> DataFrame:
    """Return the edges whose target exists in ``product_df``."""
    return _join_on_target(edges, product_df, "left_semi")


def dangling_similar(edges: DataFrame, product_df: DataFrame) -> DataFrame:
    """Return the edges whose target is missing from ``product_df``."""
    return _join_on_target(edges, product_df, "left_anti")


def _distinct_asins(dump: Dump) -> DataFrame:
    return dump.sound_records.select("asin").distinct()


def _join_on_target(edges: DataFrame, product_df: DataFrame, how: str) -> DataFrame:
    targets = product_df.selectExpr("asin AS similar_asin")
    return spread_join(edges, targets, "similar_asin", how, by="asin").select(
        edges.columns
    )
