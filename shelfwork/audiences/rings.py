"""Detect review rings: groups of accounts that give the same products the same extreme rating within a few days.

An *extreme review* has a top or bottom rating. A *burst* (the ``spree`` column) is one account's extreme reviews in one
direction and time window, and a *target* is one work, including all its editions, in that direction and window. Bursts
and targets form a bipartite graph. Its k-core indicates lockstep behavior, unless the significance test in ``chance``
attributes the overlap to coincidence. The remaining connected components are the rings. Accounts are never compared
pairwise, so the cost of a popular product is linear in its review count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfwork.audiences.chance import compute_overlap_probabilities
from shelfwork.functions.reviews import HELPFUL_RATIO
from shelfwork.graph.algorithms import connected_components, k_core
from shelfwork.operators.joins import prefilter_by_keys, spread_join
from shelfwork.operators.scratch import materialize

# Metrics that a ring distorts, keyed by the prefix of their ``_shift`` output column.
_MEASURES = {"rating": "rating", "helpful": HELPFUL_RATIO}

# Significance threshold: an overlap with a higher probability than this is treated as a coincidence.
MAX_CHANCE = 1e-5


def detect_review_rings(
    review: DataFrame,
    product: DataFrame,
    min_size: int = 3,
    days: int = 7,
    max_chance: float = MAX_CHANCE,
) -> DataFrame:
    """Return one row per account and ``direction`` in which the account participates in a ring.

    A ring has at least ``min_size`` accounts and ``min_size`` works. A ring that acts within ``days`` is detected
    regardless of its accounts' other activity. ``focus`` is the fraction of an account's reviews that belong to the
    ring, and ``chance`` is the probability that its participation is coincidental; accounts above ``max_chance`` are
    excluded.

    ``ring`` is the ring's lowest customer id. ``n_reviews`` and the two dates describe the account's ring reviews.
    ``rating_shift`` and ``helpful_shift`` are the ring's effect on mean rating and helpful ratio, averaged over its
    ``n_products``; they are null if none of those products has other reviews.
    """
    review_counts = materialize(
        review.groupBy("asin").agg(expr("count(*) AS n_reviews"))
    )
    works = materialize(
        _assign_work_ids(review, product, review_counts, min_size, days)
    )
    burst_reviews = _filter_burst_reviews(
        _get_extreme_reviews(review, works, days), min_size
    )
    edges = _bipartite_k_core(
        burst_reviews.groupBy("spree", "target", "breadth", "work").agg(
            expr("count(*) AS n_pushes")
        ),
        min_size,
    )
    popularity = materialize(
        review_counts.join(works, "asin")
        .groupBy("work")
        .agg(expr("sum(n_reviews) AS n_reviews"))
    )
    edges = _bipartite_k_core(
        compute_overlap_probabilities(materialize(edges), popularity).filter(
            col("chance") <= max_chance
        ),
        min_size,
    )
    lockstep_reviews = materialize(
        burst_reviews.join(edges, ["spree", "target"]).drop("breadth")
    )

    # Use accounts as nodes so that one account's bursts in different windows end up in the same component.
    accounts = lockstep_reviews.selectExpr("account AS node").distinct()
    labels = connected_components(
        accounts, lockstep_reviews.selectExpr("account AS src", "target AS dst")
    )
    labeled_reviews = spread_join(
        lockstep_reviews, labels.toDF("account", "label"), "account", by="review_id"
    )
    by_review = labeled_reviews.groupBy("label", "direction", *review.columns)
    ring_reviews = materialize(by_review.agg(expr("min(chance) AS chance")))

    members = ring_reviews.groupBy("label", "direction", "customer_id").agg(
        expr("count(*) AS n_reviews"),
        expr("min(review_date) AS first_date"),
        expr("max(review_date) AS last_date"),
        expr("min(chance) AS chance"),
    )
    ring_sizes = members.groupBy("label").agg(
        expr("min(customer_id) AS ring"), expr("count(*) AS ring_size")
    )
    impact = _compute_ring_impact(ring_reviews, review)
    by_customer = prefilter_by_keys(
        review.select("customer_id"), ring_reviews.select("customer_id")
    ).groupBy("customer_id")
    return (
        spread_join(
            members, ring_sizes.join(impact, "label"), "label", by="customer_id"
        )
        .join(by_customer.count(), "customer_id")
        .selectExpr(
            "ring",
            *members.columns[1:],
            "ring_size",
            *impact.columns[1:],
            "n_reviews / count AS focus",
        )
    )


def _assign_work_ids(
    review: DataFrame,
    product: DataFrame,
    review_counts: DataFrame,
    min_size: int,
    days: int,
) -> DataFrame:
    """Map each product to a ``work`` id: the lowest asin among the editions that share its reviews.

    A ring posting on a single day also produces identical reviews, so the window with the most matches is ignored.
    Outside that window, two editions need identical reviews from ``min_size`` customers, or for at least half of
    either product's remaining reviews.
    """
    content_expr = "struct(customer_id, review_date, rating, votes, helpful) AS content"
    contents = review.dropna(subset=["asin", "customer_id"]).selectExpr(
        "asin", content_expr
    )
    duplicates = (
        contents.groupBy("content")
        .agg(F.min("asin").alias("dst"), F.max("asin").alias("last"))
        .filter("dst < last")
    )
    shared_reviewers = (
        spread_join(contents, materialize(duplicates), "content", by="asin")
        .filter("asin != dst")
        .groupBy(expr("asin AS src"), "dst", "content.customer_id")
        .agg(expr("min(content.review_date) AS review_date"))
    )
    window_counts = (
        _assign_sliding_windows(shared_reviewers, days)
        .groupBy("src", "dst", "window")
        .count()
    )
    pairs = window_counts.groupBy("src", "dst").agg(
        expr("max(count) AS n_inside"),
        expr("sum(count) DIV 2 - max(count) AS n_outside"),
    )
    pairs = materialize(pairs.filter("n_outside > 0"))
    for join_key, salt_column in (("src", "dst"), ("dst", "src")):
        pairs = spread_join(
            pairs,
            review_counts.toDF(join_key, f"n_{join_key}"),
            join_key,
            by=salt_column,
        )
    edition_edges = pairs.filter(
        f"n_outside >= least({min_size}, (least(n_src, n_dst) - n_inside) / 2)"
    )
    return connected_components(product.selectExpr("asin AS node"), edition_edges).toDF(
        "asin", "work"
    )


def _assign_sliding_windows(df: DataFrame, days: int) -> DataFrame:
    """Explode each row into the two sliding windows (length ``2 * days``, slide ``days``) that contain its date."""
    bucketed = df.selectExpr("*", f"floor(unix_date(review_date) / {days}) AS slot")
    return bucketed.selectExpr("*", "explode(array(slot - 1, slot)) AS window")


def _get_extreme_reviews(review: DataFrame, works: DataFrame, days: int) -> DataFrame:
    extreme_reviews = review.filter(
        "customer_id IS NOT NULL AND (rating >= 5 OR rating <= 1)"
    )
    return (
        _assign_sliding_windows(
            spread_join(extreme_reviews, works, "asin", by="review_id"), days
        )
        .selectExpr("*", "if(rating >= 5, 'lift', 'sink') AS direction")
        .selectExpr(
            *review.columns,
            "direction",
            "work",
            "concat_ws(' ', 'account', direction, customer_id) AS account",
            "concat_ws(' ', 'spree', direction, window, customer_id) AS spree",
            "concat_ws(' ', 'target', direction, window, work) AS target",
        )
    )


def _filter_burst_reviews(reviews: DataFrame, min_size: int) -> DataFrame:
    """Keep reviews in bursts with at least ``min_size`` distinct targets, adding that count as ``breadth``."""
    bursts = (
        reviews.groupBy("spree")
        .agg(expr("count(DISTINCT target) AS breadth"))
        .filter(f"breadth >= {min_size}")
    )
    return materialize(
        spread_join(reviews, materialize(bursts), "spree", by="review_id")
    )


def _bipartite_k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the ``(spree, target)`` edges with both endpoints in the k-core, where k is ``min_degree``."""
    edges = materialize(edges)
    core_nodes = k_core(edges.selectExpr("spree AS src", "target AS dst"), min_degree)
    for join_key, salt_column in (("spree", "target"), ("target", "spree")):
        edges = spread_join(
            edges,
            core_nodes.selectExpr(f"node AS {join_key}"),
            join_key,
            "left_semi",
            by=salt_column,
        )
    return edges


def _compute_ring_impact(ring_reviews: DataFrame, review: DataFrame) -> DataFrame:
    """Return each ring's product count and the average difference in product means with and without its reviews."""

    def build_agg_exprs(prefix: str) -> list:
        return [
            expr(
                f"struct(coalesce(sum({sql}), 0) AS total, count({sql}) AS n) AS {prefix}_{name}"
            )
            for name, sql in _MEASURES.items()
        ]

    ring_totals = ring_reviews.groupBy("label", "asin").agg(*build_agg_exprs("ring"))
    product_totals = (
        prefilter_by_keys(review, ring_reviews.select("asin"))
        .groupBy("asin")
        .agg(*build_agg_exprs("all"))
    )
    shift_exprs = (
        expr(
            f"avg(try_divide(all_{name}.total, all_{name}.n)"
            f" - try_divide(all_{name}.total - ring_{name}.total, all_{name}.n - ring_{name}.n)) AS {name}_shift"
        )
        for name in _MEASURES
    )
    return (
        ring_totals.join(product_totals, "asin")
        .groupBy("label")
        .agg(expr("count(*) AS n_products"), *shift_exprs)
    )
