"""Entry points that run the reports against a catalog folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.reports import categories, customers, helpfulness, sellers
from shelfwork.sources.store import read_tables

# Default product for the single-product reports.
DEFAULT_ASIN = "0000042421"


def better_selling_similar(
    spark: SparkSession, folder: str, asin: str = DEFAULT_ASIN
) -> DataFrame:
    """Return the products similar to ``asin`` that outsell it (report 2)."""
    return sellers.better_selling_similar(
        *read_tables(spark, folder, "product", "product_similar"), asin
    )


def top_sellers_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best sellers in each product group (report 4)."""
    return sellers.top_sellers_by_group(*read_tables(spark, folder, "product"))


def most_helpful_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten products with the most helpful reviews (report 5)."""
    return helpfulness.most_helpful_products(
        *read_tables(spark, folder, "review", "product")
    )


def most_helpful_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five categories whose products have the most helpful positive reviews (report 6)."""
    return helpfulness.most_helpful_categories(
        *read_tables(spark, folder, "review", "product_category", "category")
    )


def top_reviewers_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten customers with the most reviews in each product group (report 7)."""
    return customers.top_reviewers_by_group(
        *read_tables(spark, folder, "review", "product")
    )


def ranked_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that have a sales rank."""
    return sellers.ranked_products(*read_tables(spark, folder, "product"))


def rank_products_in_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every ranked product's exact sales position within its group."""
    return sellers.rank_in_group(*read_tables(spark, folder, "product"))


def ratings_by_rank_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize review volume and ratings by sales rank decile in each group."""
    return sellers.ratings_by_rank_decile(
        *read_tables(spark, folder, "product", "review")
    )


def better_selling_similar_all(spark: SparkSession, folder: str) -> DataFrame:
    """Return the better-selling similar products for every product."""
    return sellers.better_selling_similar_all(
        *read_tables(spark, folder, "product", "product_similar")
    )


def helpful_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews that have votes, with their ratio of helpful votes."""
    return helpfulness.helpful_ratios(*read_tables(spark, folder, "review"))


def positive_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews rated above 3."""
    return helpfulness.positive_reviews(*read_tables(spark, folder, "review"))


def product_helpfulness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both helpfulness scores for every product."""
    return helpfulness.product_helpfulness(
        *read_tables(spark, folder, "review", "product")
    )


def category_product_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product scores that make up each category's helpfulness score."""
    return helpfulness.category_product_scores(
        *read_tables(spark, folder, "review", "product_category", "category")
    )


def category_helpfulness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the helpfulness score of every category at every level of the hierarchy."""
    return helpfulness.category_helpfulness(
        *read_tables(spark, folder, "review", "product_category", "category")
    )


def category_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Expand every product link to all ancestors of its category."""
    return categories.category_closure(
        *read_tables(spark, folder, "product_category", "category")
    )


def product_breadcrumbs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full category path from the root for every product link."""
    return categories.product_breadcrumbs(
        *read_tables(spark, folder, "product_category", "category")
    )


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up product counts, review count, mean rating and best sales rank for each category."""
    return categories.category_rollup(
        *read_tables(spark, folder, "category", "product_category", "product", "review")
    )


def top_sellers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best sellers under each category."""
    return categories.top_sellers_by_category(
        *read_tables(spark, folder, "category", "product_category", "product")
    )


def reviewer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reviews per customer and product group."""
    return customers.reviewer_counts(*read_tables(spark, folder, "review", "product"))


def rank_reviewers_in_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every customer's exact rank by review count in each product group."""
    return customers.rank_reviewers(*read_tables(spark, folder, "review", "product"))


def top_reviewers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most active customers under each category."""
    tables = read_tables(
        spark, folder, "category", "product_category", "product", "review"
    )
    return customers.top_reviewers_by_category(*tables)


def reviewer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Derive customer profiles from the reviews, since the catalog has no customer table."""
    return customers.reviewer_profiles(*read_tables(spark, folder, "review", "product"))
