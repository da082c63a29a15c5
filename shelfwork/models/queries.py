"""Entry points that train and apply each model on a catalog folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.models import (
    product_group,
    review_effects,
    sales_rank,
    segments,
    similar_products,
)
from shelfwork.sources.store import read_tables


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted rating for each of the latest reviews."""
    return review_effects.predict_ratings(*read_tables(spark, folder, "review"))


def predict_review_helpfulness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted helpful ratio for each of the latest reviews."""
    return review_effects.predict_helpfulness(*read_tables(spark, folder, "review"))


def classify_product_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's actual group and the group predicted from its title."""
    return product_group.classify_product_group(*read_tables(spark, folder, "product"))


def estimate_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the sales rank of each product whose rank is missing or held out."""
    tables = read_tables(
        spark, folder, "product", "review", "product_similar", "product_category"
    )
    return sales_rank.estimate_sales_rank(*tables)


def suggest_similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest five similar products for each product whose similar-product list is empty or held out."""
    tables = read_tables(
        spark, folder, "product", "product_similar", "product_category", "review"
    )
    return similar_products.suggest_similar_products(*tables)


def segment_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into six segments by review behaviour."""
    return segments.segment_customers(*read_tables(spark, folder, "review"))
