"""Entry points that run the audience jobs against a catalog folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.audiences import core, editions, pairs, rings
from shelfwork.sources.store import read_tables


def co_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs reviewed by the same customers, down-weighting high-volume reviewers."""
    return pairs.co_reviewed_products(*read_tables(spark, folder, "review"))


def similar_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs whose reviewer sets have high Jaccard similarity."""
    return pairs.similar_audiences(*read_tables(spark, folder, "review"))


def similar_edge_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize what the two products of each similar-product edge have in common."""
    tables = read_tables(
        spark, folder, "product_similar", "product", "product_category", "review"
    )
    return pairs.similar_edge_evidence(*tables)


def shared_review_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return families of products with identical review sets."""
    return editions.shared_review_editions(*read_tables(spark, folder, "review"))


def review_dense_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers and products in the 5-core of the review graph."""
    return core.find_dense_core(*read_tables(spark, folder, "review"))


def find_review_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts that coordinate to raise or lower product ratings, with each ring's impact on its targets."""
    return rings.detect_review_rings(*read_tables(spark, folder, "review", "product"))
