"""Who writes the reviews. In the rankings, all reviews without a customer count as one customer's."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc, expr

from shelfwork.functions.reviews import HELPFUL_RATIO, mean_rating
from shelfwork.operators.joins import spread_join
from shelfwork.operators.numbering import number_rows
from shelfwork.operators.ranking import top_k_per_group, union_all
from shelfwork.operators.scratch import materialize
from shelfwork.reports.categories import categories_per_product
from shelfwork.reports.ratings import reviews_with_product

# A customer's activity: what one review contributes, and how contributions combine.
_ACTIVITY_AGGREGATES = {
    "n_reviews": ("1", "sum"),
    "first_date": ("review_date", "min"),
    "last_date": ("review_date", "max"),
    "n_rated": ("int(rating IS NOT NULL)", "sum"),
    "rating_sum": ("rating", "sum"),
    "n_ratios": (f"int({HELPFUL_RATIO} IS NOT NULL)", "sum"),
    "ratio_sum": (HELPFUL_RATIO, "sum"),
}


def most_active_first() -> list[Column]:
    """The order of every customer ranking."""
    return [desc("n_reviews"), asc_nulls_last("customer_id")]


def reviewer_counts(review: DataFrame, product: DataFrame) -> DataFrame:
    """The number of reviews that each customer wrote in each product group, repeats included."""
    grouped = reviews_with_product(review, product, "group_name").groupBy(
        "group_name", "customer_id"
    )
    return grouped.agg(expr("count(*) AS n_reviews"))


def top_reviewers_by_group(
    review: DataFrame, product: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` customers with the most reviews in each product group."""
    best = top_k_per_group(
        reviewer_counts(review, product), ["group_name"], most_active_first(), k
    )
    return best.select("place", "group_name", "customer_id", "n_reviews")


def rank_reviewers(review: DataFrame, product: DataFrame) -> DataFrame:
    """Every customer's exact ``place`` by number of reviews in each product group."""
    placed = number_rows(
        reviewer_counts(review, product), ["group_name"], most_active_first()
    )
    return placed.select("group_name", "place", "customer_id", "n_reviews")


def top_reviewers_by_category(
    category: DataFrame,
    product_category: DataFrame,
    product: DataFrame,
    review: DataFrame,
    k: int = 10,
    n_pace_setters: int = 2000,
) -> DataFrame:
    """The ``k`` customers with the most reviews of the products under every category.

    A review counts in a dozen categories, so counting everyone everywhere would shuffle a multiple of the
    table. The ``n_pace_setters`` most active customers are ranked first. Anyone else is counted only in the
    categories where their total could still reach the list. The result does not depend on that number.
    """
    known_links = product_category.join(product, "asin", "left_semi")
    under = materialize(categories_per_product(known_links, category).drop("linked"))
    totals = materialize(
        review.groupBy("customer_id").agg(expr("count(*) AS n_reviews"))
    )
    pace_setters = materialize(
        totals.orderBy(*most_active_first())
        .limit(n_pace_setters)
        .toDF("customer_id", "pace")
    )

    def per_category(reviews: DataFrame) -> DataFrame:
        filed = spread_join(reviews, under, "asin", by="review_id", keys_like=review)
        return filed.selectExpr("*", "explode(under) AS category_id")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("category_id", "customer_id").agg(
            expr("count(*) AS n_reviews")
        )

    def best(counts: DataFrame) -> DataFrame:
        return top_k_per_group(counts, ["category_id"], most_active_first(), k)

    marked = review.join(broadcast(pace_setters), "customer_id", "left")
    sets_pace = "pace IS NOT NULL OR customer_id IS NULL"
    front = materialize(best(counted(per_category(marked.filter(sets_pace)))))
    bars = front.filter(f"place = {k}").selectExpr("category_id", "n_reviews AS bar")
    others = per_category(
        marked.filter(f"NOT ({sets_pace})").join(totals, "customer_id")
    )
    in_reach = spread_join(
        others, materialize(bars), "category_id", "left", by="review_id"
    )
    contenders = union_all(
        front, counted(in_reach.filter("n_reviews >= coalesce(bar, 0)"))
    )
    return best(contenders).select("category_id", "place", "customer_id", "n_reviews")


def reviewer_profiles(review: DataFrame, product: DataFrame) -> DataFrame:
    """One row per customer: how much, when and how they review, and the product group they review most."""
    signed = review.filter("customer_id IS NOT NULL")
    combined = [
        expr(f"{combine}({name}) AS {name}")
        for name, (_, combine) in _ACTIVITY_AGGREGATES.items()
    ]
    per_group = (
        spread_join(
            signed, product.select("asin", "group_name"), "asin", "left", by="review_id"
        )
        .selectExpr(
            "customer_id",
            "group_name",
            "asin",
            *(f"{sql} AS {name}" for name, (sql, _) in _ACTIVITY_AGGREGATES.items()),
        )
        .groupBy("customer_id", "group_name")
        .agg(*combined, expr("count(DISTINCT asin) AS n_products"))
    )
    per_customer = per_group.groupBy("customer_id").agg(
        *combined,
        expr("sum(n_products) AS n_products"),
        expr(
            "min(struct(-n_reviews, group_name)) FILTER (WHERE group_name IS NOT NULL) AS main"
        ),
    )
    return per_customer.select(
        "customer_id",
        "n_reviews",
        "n_products",
        "first_date",
        "last_date",
        mean_rating(),
        expr("try_divide(ratio_sum, n_ratios) AS avg_helpful_ratio"),
        expr("main.group_name AS main_group"),
    )
