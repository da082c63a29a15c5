"""Dry runs of the maintenance jobs on a folder containing a catalog, its feeds and its removal requests.

Each job writes its tables to a temporary branch, so the source folder is not modified.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.maintenance import (
    cascades,
    constraints,
    derived,
    history,
    repair,
    upserts,
)
from shelfwork.operators.ranking import union_all
from shelfwork.schema import CATALOG_TABLES, PRODUCT_STATS
from shelfwork.sources.store import Store, create_temporary_branch


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each rule as if both feeds were appended to their tables without validation."""
    store = Store.open(spark, folder)
    tables = {name: store[name] for name in CATALOG_TABLES}
    tables_with_feeds = {
        name: union_all(tables[name], store[f"{name}_feed"])
        for name in ("product", "review")
    }
    return constraints.check_constraints(tables | tables_with_feeds)


def upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product table after upserting the product feed, with the action applied to each row."""
    store = create_temporary_branch(spark, folder)
    merged = upserts.upsert_products(store, store["product_feed"])
    return upserts.with_last_action(merged, "product").drop(*PRODUCT_STATS)


def upsert_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review table after upserting the review feed, with the action applied to each row."""
    store = create_temporary_branch(spark, folder)
    return upserts.with_last_action(
        upserts.upsert_reviews(store, store["review_feed"]), "review"
    )


def cascade_delete_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products deleted by the removal requests, with their dependent row counts."""
    store = create_temporary_branch(spark, folder)
    return cascades.delete_products(store, store["removal_request"])["deleted_products"]


def cascade_delete_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories deleted by the removal requests, with their product link counts."""
    store = create_temporary_branch(spark, folder)
    return cascades.delete_categories(store, store["removal_request"])[
        "deleted_categories"
    ]


def refresh_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's category and review statistics, recomputed from the stored tables."""
    refreshed = derived.refresh_product_stats(create_temporary_branch(spark, folder))
    return refreshed["product"].selectExpr(
        "asin",
        "bigint(n_category_paths) AS n_categories",
        "bigint(n_reviews)",
        "bigint(n_low_reviews)",
        "avg_rating",
    )


def repair_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows quarantined by a repair, with the rule that each violates."""
    return repair.list_quarantined_rows(
        repair.repair_catalog(create_temporary_branch(spark, folder))
    )


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's title, group and sales rank history given the product feed, with validity intervals."""
    store = create_temporary_branch(spark, folder)
    return history.publish_product_history(store, store["product_feed"])[
        "product_history"
    ]


def collapse_repeated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated review table, with the number of original rows per review."""
    store = derived.collapse_repeated_reviews(create_temporary_branch(spark, folder))
    return (
        store["review"]
        .join(store["review_copies"], "review_id", "left")
        .fillna(1, ["n_copies"])
    )


def publish_reviews_with_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews joined with their products, read back from the year-partitioned table."""
    return derived.publish_reviews_with_product(create_temporary_branch(spark, folder))[
        "review_with_product"
    ]
