"""Jobs that rebuild derived tables from the stored tables."""

from pyspark.sql.functions import col, expr

from shelfwork.functions.reviews import mean_rating, rating_totals
from shelfwork.operators.scratch import materialize
from shelfwork.reports.ratings import reviews_with_product
from shelfwork.schema import PRODUCT_FIELDS, REVIEW_FIELDS
from shelfwork.sources.store import Store


def refresh_product_stats(store: Store) -> Store:
    """Publish ``product`` with recomputed category link counts (``n_category_paths``) and review statistics.

    The statistics written at load time reflect only a product's first dump record and go stale afterwards.
    """
    product = store["product"].select("product_id", "asin", *PRODUCT_FIELDS)
    link_counts = (
        store["product_category"]
        .groupBy("asin")
        .agg(expr("count(*) AS n_category_paths"))
    )
    review_stats = store["review"].groupBy("asin").agg(*rating_totals())
    count_columns = ["n_category_paths", "n_reviews", "n_low_reviews"]
    joined = (
        product.join(link_counts, "asin", "left")
        .join(review_stats, "asin", "left")
        .fillna(0, count_columns)
    )
    refreshed = joined.select(
        *product.columns,
        *(col(name).cast("int") for name in count_columns),
        mean_rating()
    )
    return store.stage({"product": refreshed}).commit()


def collapse_repeated_reviews(store: Store) -> Store:
    """Deduplicate reviews that differ only by id, keeping the lowest id.

    ``review_copies`` records ``n_copies`` for each retained review that had duplicates.
    """
    grouped = store["review"].groupBy(*REVIEW_FIELDS)
    deduplicated = materialize(
        grouped.agg(expr("min(review_id) AS review_id"), expr("count(*) AS n_copies"))
    )
    updated_tables = {
        "review": deduplicated.select("review_id", *REVIEW_FIELDS),
        "review_copies": deduplicated.filter("n_copies > 1").select(
            "review_id", "n_copies"
        ),
    }
    return store.stage(updated_tables).commit()


def publish_reviews_with_product(store: Store) -> Store:
    """Publish ``review_with_product`` for analysts: reviews joined with product columns, partitioned by year."""
    review = store["review"]
    denormalized = reviews_with_product(
        review, store["product"], *PRODUCT_FIELDS
    ).selectExpr(*review.columns, *PRODUCT_FIELDS, "year(review_date) AS review_year")
    return store.stage(
        {"review_with_product": denormalized}, partition_by=["review_year"]
    ).commit()
