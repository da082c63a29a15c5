"""Approximate distinct counts, quantiles, percentile ranks and heavy hitters without shuffling the input rows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from shelfwork.functions.reviews import IS_ON_SCALE
from shelfwork.operators.hierarchy import expand_to_ancestors
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize
from shelfwork.reports.helpfulness import helpful_ratios
from shelfwork.reports.ratings import reviews_with_product
from shelfwork.reports.sellers import ranked_products

# At this accuracy, a quantile sketch has a rank error of at most 0.05% of the row count.
QUANTILE_ACCURACY = 2000


def reviewers_by_category(
    review: DataFrame,
    product_category: DataFrame,
    category: DataFrame,
    log2_registers: int = 13,
) -> DataFrame:
    """Estimate the distinct reviewer count of each category subtree, with a standard error of 1.2% by default.

    HyperLogLog sketches are built per product, then merged per linked category and ancestor without double counting.
    """
    non_anonymous = review.filter("customer_id IS NOT NULL")
    per_product = non_anonymous.groupBy("asin").agg(
        hll_sketch_agg("customer_id", log2_registers).alias("customers")
    )
    hll_union = hll_union_agg("customers")
    per_category = (
        product_category.join(per_product, "asin")
        .groupBy("category_id")
        .agg(hll_union.alias("customers"))
    )
    by_ancestor = expand_to_ancestors(per_category, category).groupBy("category_id")
    return by_ancestor.agg(hll_sketch_estimate(hll_union).alias("n_reviewers"))


def helpful_quantiles(
    review: DataFrame,
    product: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate percentiles of the helpful ratio for each product group and star rating."""
    ratios = helpful_ratios(review.filter(f"{IS_ON_SCALE} AND helpful IS NOT NULL"))
    quantiles = percentile_approx(
        "ratio", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        reviews_with_product(ratios, product, "group_name")
        .groupBy("group_name", "rating")
        .agg(
            expr("count(*) AS n_reviews"),
            map_from_arrays(lit(list(percents)), quantiles).alias("by_percent"),
        )
        .selectExpr("*", "explode(by_percent) AS (pct, ratio)")
        .select("group_name", "rating", "pct", "n_reviews", "ratio")
    )


def rank_percentiles(product: DataFrame, log2_buckets: int = 8) -> DataFrame:
    """Estimate each ranked product's ``top_share``: the fraction of its group with an equal or better sales rank.

    Computes evenly spaced quantiles of each group's ranks, then finds each product's bucket by binary
    search. The error is one bucket width plus the quantile error, under 0.005 by default.
    """
    ranked = ranked_products(product).drop("title")
    n_buckets = 2**log2_buckets
    fractions_sql = ", ".join(
        f"{bucket / n_buckets}D" for bucket in range(1, n_buckets + 1)
    )
    boundaries = ranked.groupBy("group_name").agg(
        expr(
            f"percentile_approx(sales_rank, array({fractions_sql}), {QUANTILE_ACCURACY}) AS cuts"
        )
    )
    bucketed = spread_join(
        ranked, materialize(boundaries), "group_name", by="asin"
    ).withColumn("passed", lit(0))
    for stride in (*(2**bit for bit in reversed(range(log2_buckets))), 1):
        increment_sql = f"if(cuts[passed + {stride - 1}] <= sales_rank, {stride}, 0)"
        bucketed = bucketed.withColumn("passed", expr(f"passed + {increment_sql}"))
    return bucketed.selectExpr(*ranked.columns, f"passed / {n_buckets} AS top_share")


def heavy_reviewers(review: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all customers with at least ``min_share`` of a year's non-anonymous reviews, and none below half of that.

    A frequent-items sketch tracking n items has a count error below 3.5 / n of the total. Here that is
    under a fifth of ``min_share``, so a threshold of ``0.75 * min_share`` separates the two groups.
    """
    n_tracked = ceil(20 / min_share)
    n_returned = ceil(2 / min_share)
    return (
        review.filter("customer_id IS NOT NULL")
        .groupBy(year("review_date").alias("review_year"))
        .agg(
            expr("count(*) AS year_total"),
            expr(f"approx_top_k(customer_id, {n_returned}, {n_tracked}) AS top"),
        )
        .selectExpr(
            "review_year", "inline(top) AS (customer_id, n_reviews)", "year_total"
        )
        .filter(f"n_reviews >= {0.75 * min_share}D * year_total")
    )
