"""Estimate a product's sales rank with linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, greatest, least, lit

from shelfwork.functions.reviews import IS_ON_SCALE
from shelfwork.models.holdout import HELD_OUT
from shelfwork.models.linear import fit_linear
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize, materialize_and_measure

WORST_RANK = 2**31 - 1

# Pseudo-count that shrinks a mean over few known ranks toward the global mean.
SHRINKAGE = 5


def estimate_sales_rank(
    product: DataFrame,
    review: DataFrame,
    product_similar: DataFrame,
    product_category: DataFrame,
    holdout_condition: str = HELD_OUT,
) -> DataFrame:
    """Return an ``estimated_rank`` for each product whose rank is missing or held out.

    Regresses the log rank on the product's review and edge features, and on the known ranks of its
    neighbours and of the other products in its group and categories.
    """
    products, mean_log_rank = materialize_and_measure(
        product.selectExpr(
            "asin",
            "group_name",
            "sales_rank",
            f"coalesce(sales_rank > 0, false) AND ({holdout_condition}) AS held_out",
        ).selectExpr(
            "*", "if(sales_rank > 0 AND NOT held_out, ln(sales_rank), NULL) AS log_rank"
        ),
        "avg(log_rank)",
    )
    deviations = products.selectExpr(
        "asin", "group_name", f"log_rank - {mean_log_rank}D AS deviation"
    )
    category_deviations = materialize(
        product_category.join(deviations.drop("group_name"), "asin")
    )
    feature_dfs = (
        _review_features(review),
        _neighbour_features(product_similar, deviations),
        _peer_features(deviations, "group_name"),
        _peer_features(category_deviations, "category_id"),
    )
    feature_cols = [
        name
        for feature_df in feature_dfs
        for name in feature_df.columns
        if name != "asin"
    ]
    for feature_df in feature_dfs:
        products = products.join(feature_df, "asin", "left")
    dataset = materialize(products.fillna(0, feature_cols))

    log_rank = fit_linear(
        dataset.filter("log_rank IS NOT NULL"), feature_cols, "log_rank"
    )
    estimate = least(greatest(exp(log_rank), lit(1)), lit(WORST_RANK)).alias(
        "estimated_rank"
    )
    return dataset.filter("log_rank IS NULL").select(
        "asin", "held_out", "sales_rank", estimate
    )


def _review_features(review: DataFrame) -> DataFrame:
    return review.groupBy("asin").agg(
        expr("1 AS is_reviewed"),
        expr("log1p(count(*)) AS log_reviews"),
        expr("pow(log1p(count(*)), 2) AS log_reviews_squared"),
        expr(f"avg(if({IS_ON_SCALE}, rating - 3, NULL)) AS rating_above_middle"),
    )


def _neighbour_features(product_similar: DataFrame, deviations: DataFrame) -> DataFrame:
    neighbours = product_similar.filter("asin != similar_asin").selectExpr(
        "stack(2, asin, similar_asin, false, similar_asin, asin, true) AS (asin, neighbour, is_incoming)"
    )
    joined = spread_join(
        neighbours,
        deviations.selectExpr("asin AS neighbour", "deviation"),
        "neighbour",
        by="asin",
    )
    return joined.groupBy("asin").agg(
        expr("log1p(count_if(is_incoming)) AS log_edges_in"),
        expr("log1p(count_if(NOT is_incoming)) AS log_edges_out"),
        expr(
            f"sum(deviation) / (count(deviation) + {SHRINKAGE}) AS neighbour_deviation"
        ),
    )


def _peer_features(deviations: DataFrame, key: str) -> DataFrame:
    """Compute the smoothed leave-one-out mean log-rank deviation of the products that share a ``key``."""
    totals = deviations.groupBy(key).agg(
        expr("sum(deviation) AS total"), expr("count(deviation) AS n")
    )
    leave_one_out_mean = f"(total - coalesce(deviation, 0)) / (n - int(deviation IS NOT NULL) + {SHRINKAGE})"
    by_product = spread_join(deviations, totals, key, by="asin").groupBy("asin")
    return by_product.agg(expr(f"avg({leave_one_out_mean}) AS {key}_deviation"))
