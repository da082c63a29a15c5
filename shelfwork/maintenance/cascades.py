"""Cascading deletes for products and categories.

Requests for null or unknown keys are ignored, so existing orphan rows are not deleted. Each job publishes
the updated tables and a deletion report in a single commit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwork.operators.hierarchy import build_ancestor_paths
from shelfwork.operators.joins import prefilter_by_keys, spread_join
from shelfwork.operators.scratch import materialize
from shelfwork.schema import CATALOG_TABLES
from shelfwork.sources.store import Store

# Columns that reference a product, in any table.
_ASIN_COLUMNS = ("asin", "similar_asin")

_REPORTED_COUNTS = {
    "n_reviews": ("review", "asin"),
    "n_links": ("product_category", "asin"),
    "n_edges_out": ("product_similar", "asin"),
    "n_edges_in": ("product_similar", "similar_asin"),
}


def delete_products(store: Store, requests: DataFrame) -> Store:
    """Delete each requested ``asin`` from every table: reviews, links, edges, pending edges and derived rows.

    Afterwards they appear only in ``deleted_products``, which counts the deleted rows of each kind per product.
    """
    product = store["product"]
    to_delete = materialize(
        product.join(
            _distinct_request_keys(requests, "asin"), "asin", "left_semi"
        ).select("asin", "product_id")
    )

    updated_tables = {}
    for table in filter(
        store.__contains__, {*CATALOG_TABLES, "pending_similar", *store.tables}
    ):
        existing = store[table]
        for column in set(_ASIN_COLUMNS) & set(existing.columns):
            df = updated_tables.get(table, existing)
            keys = to_delete.selectExpr(f"asin AS {column}")
            remaining = spread_join(
                df,
                keys,
                column,
                "left_anti",
                by=existing.columns[:2],
                keys_like=existing,
            )
            updated_tables[table] = remaining.select(existing.columns)

    report = to_delete
    for count_column, (table, column) in _REPORTED_COUNTS.items():
        reference_counts = _count_references(
            store[table], to_delete.selectExpr(f"asin AS {column}")
        )
        report = report.join(
            reference_counts.toDF("asin", count_column), "asin", "left"
        ).fillna(0, [count_column])
    return store.stage({**updated_tables, "deleted_products": report}).commit()


def delete_categories(store: Store, requests: DataFrame) -> Store:
    """Delete each requested ``category_id``, its descendants and all of their product links.

    ``deleted_categories`` records whether each was directly ``requested`` and how many of its links were deleted.
    """
    category = store["category"]
    links = store["product_category"]
    ancestors = build_ancestor_paths(category).selectExpr(
        "category_id", "explode(path) AS ancestor_id"
    )
    requested = _distinct_request_keys(requests, "category_id").toDF("ancestor_id")
    to_delete = materialize(
        spread_join(ancestors, requested, "ancestor_id", "left_semi", by="category_id")
        .groupBy("category_id")
        .agg(expr("any(ancestor_id = category_id) AS requested"))
    )

    keys = to_delete.select("category_id")
    link_counts = _count_references(links, keys).toDF("category_id", "n_links")
    updated_tables = {
        "category": category.join(keys, "category_id", "left_anti"),
        "product_category": spread_join(
            links, keys, "category_id", "left_anti", by="asin"
        ).select(links.columns),
        "deleted_categories": (
            category.join(to_delete, "category_id")
            .join(link_counts, "category_id", "left")
            .fillna(0, ["n_links"])
        ),
    }
    return store.stage(updated_tables).commit()


def _distinct_request_keys(requests: DataFrame, key: str) -> DataFrame:
    return requests.select(key).dropna().distinct()


def _count_references(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Count the rows of ``df`` for each of the ``keys`` it references. The result may also include other keys."""
    return (
        prefilter_by_keys(df.select(keys.columns), keys).groupBy(keys.columns).count()
    )
