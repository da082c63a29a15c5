"""Entry points that run the graph jobs against a catalog folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.graph import similar
from shelfwork.sources.store import read_tables


def _load_graph(spark: SparkSession, folder: str) -> similar.ProductGraph:
    return similar.build_product_graph(
        *read_tables(spark, folder, "product", "product_similar")
    )


def similar_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the connected components of the similar-product graph."""
    return similar.components(_load_graph(spark, folder))


def similar_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the similar-product graph using label propagation."""
    return similar.communities(_load_graph(spark, folder))


def similar_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's PageRank in the similar-product graph."""
    return similar.page_rank(_load_graph(spark, folder))


def similar_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's degree, triangle count and local clustering coefficient."""
    return similar.triangles(_load_graph(spark, folder))


def hops_to_top_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Find each product's nearest top seller and its distance in hops."""
    product, product_similar = read_tables(spark, folder, "product", "product_similar")
    return similar.hops_to_top_seller(
        similar.build_product_graph(product, product_similar), product
    )


def better_seller_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the end of each product's chain of better-selling similar products."""
    return similar.better_seller_chains(
        *read_tables(spark, folder, "product", "product_similar")
    )
