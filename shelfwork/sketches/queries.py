"""Entry points that run the approximate aggregations on a catalog folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.sketches import estimates
from shelfwork.sources.store import read_tables


def approx_reviewers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct reviewer count of each category subtree."""
    return estimates.reviewers_by_category(
        *read_tables(spark, folder, "review", "product_category", "category")
    )


def approx_helpful_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the helpful ratio for each product group and star rating."""
    return estimates.helpful_quantiles(*read_tables(spark, folder, "review", "product"))


def approx_rank_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each ranked product's sales rank percentile within its group."""
    return estimates.rank_percentiles(*read_tables(spark, folder, "product"))


def approx_heavy_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters among each year's reviewers, using approximate review counts."""
    return estimates.heavy_reviewers(*read_tables(spark, folder, "review"))
