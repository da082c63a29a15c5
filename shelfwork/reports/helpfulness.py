"""Review helpfulness reports by product and by category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_first, expr

from shelfwork.functions.numeric import SCORE_PLACES, exact_mean, truncate
from shelfwork.functions.reviews import HELPFUL_RATIO, IS_POSITIVE, IS_VOTED
from shelfwork.operators.hierarchy import expand_to_ancestors
from shelfwork.operators.ranking import top_k
from shelfwork.reports.categories import category_closure


def helpful_ratios(review: DataFrame) -> DataFrame:
    """Return the reviews that have votes, with the ``ratio`` of helpful votes to total votes."""
    return review.filter(IS_VOTED).selectExpr("*", f"{HELPFUL_RATIO} AS ratio")


def positive_reviews(review: DataFrame) -> DataFrame:
    """Return the reviews rated above the midpoint of the rating scale."""
    return review.filter(IS_POSITIVE)


def mean_helpful_ratio(review: DataFrame) -> DataFrame:
    """Compute the mean helpful ratio per product. Reviews are not weighted by vote count."""
    by_product = helpful_ratios(review).filter("asin IS NOT NULL").groupBy("asin")
    return by_product.agg(expr("avg(ratio) AS avg_helpful_ratio"))


def mean_positive_helpful(review: DataFrame) -> DataFrame:
    """Compute each product's mean number of helpful votes per positive review."""
    by_product = positive_reviews(review).filter("asin IS NOT NULL").groupBy("asin")
    return by_product.agg(
        exact_mean("sum(helpful)", "count(helpful)").alias("mean_helpful")
    )


def most_helpful_products(
    review: DataFrame, product: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` products with the highest ``mean_helpful_ratio``, with no minimum review count."""
    scored = mean_helpful_ratio(review).join(product, "asin")
    rounded = scored.selectExpr(
        "asin",
        "title",
        f"round(avg_helpful_ratio, {SCORE_PLACES}) AS avg_helpful_ratio",
    )
    return top_k(rounded, [desc_nulls_first("avg_helpful_ratio"), "asin"], k).select(
        "place", *rounded.columns
    )


def product_helpfulness(review: DataFrame, product: DataFrame) -> DataFrame:
    """Compute both helpfulness scores and their review counts for every product in a single pass."""
    scores = review.groupBy("asin").agg(
        expr(f"count_if({IS_VOTED}) AS n_voted"),
        expr(f"avg({HELPFUL_RATIO}) AS avg_helpful_ratio"),
        expr(f"count_if({IS_POSITIVE}) AS n_positive"),
        expr(f"avg(if({IS_POSITIVE}, helpful, NULL)) AS mean_helpful"),
    )
    return (
        product.select("asin")
        .join(scores, "asin", "left")
        .fillna(0, ["n_voted", "n_positive"])
    )


def category_product_scores(
    review: DataFrame, product_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Return the product scores that ``category_helpfulness`` averages, one row per link and category on its path."""
    scored = category_closure(
        product_category.join(mean_positive_helpful(review), "asin"), category
    )
    return scored.join(category, "category_id").selectExpr(
        "category_id",
        "name",
        "asin",
        "linked_id",
        "double(mean_helpful) AS mean_helpful",
    )


def category_helpfulness(
    review: DataFrame, product_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Average ``mean_positive_helpful`` over the links to each category and its descendants.

    A product with three links under a category counts three times in that category. Scores are pre-aggregated
    by linked category, so only one row per category is expanded to ancestors.
    """
    direct_totals = (
        product_category.join(mean_positive_helpful(review), "asin")
        .groupBy("category_id")
        .agg(
            expr("count(*) AS n_scores"),
            expr("count(mean_helpful) AS n_known"),
            expr("sum(mean_helpful) AS total"),
        )
    )
    avg_helpful = truncate(exact_mean("sum(total)", "sum(n_known)")).alias(
        "avg_helpful"
    )
    scores = (
        expand_to_ancestors(direct_totals, category)
        .groupBy("category_id")
        .agg(expr("sum(n_scores) AS n_scores"), avg_helpful)
    )
    return scores.join(category, "category_id").select(
        "category_id", "name", "n_scores", "avg_helpful"
    )


def most_helpful_categories(
    review: DataFrame, product_category: DataFrame, category: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` categories with the highest ``category_helpfulness``. Category names may not be unique."""
    scores = category_helpfulness(review, product_category, category)
    ranked = top_k(scores, [desc_nulls_first("avg_helpful"), "category_id"], k)
    return ranked.selectExpr("place", "name AS category", "avg_helpful")
