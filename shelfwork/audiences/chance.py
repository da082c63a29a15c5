"""Significance test for the overlap between a review burst (``spree``) and a group of targets.

Under the null model, an account gives extreme ratings to works in proportion to how often others review them. A very
active account, such as a shared one, is then expected to hit a few targets in most groups, and unrelated accounts may
overlap on best sellers. Hitting several rarely reviewed works in one group remains unlikely at any activity level.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwork.graph.algorithms import connected_components
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize

# Smoothing term: works assumed to exist outside the dataset, so a small sample does not make every overlap likely.
UNLISTED_WORKS = 1000

# Bursts with at least this multiple of a target's median breadth are tested, but do not link targets into groups.
LINKING_BREADTH = 10


def compute_overlap_probabilities(edges: DataFrame, popularity: DataFrame) -> DataFrame:
    """Score each edge with ``chance``, the probability that its burst's overlap with the target group is random.

    The score is an upper bound on the expected number of equally large and equally rare subsets of the group's targets
    hit by a random burst of the same breadth. ``edges`` has columns (spree, target, breadth, work, n_pushes), and
    ``popularity`` has ``n_reviews`` per ``work``.
    """
    smoothed_total = popularity.selectExpr(
        f"coalesce(sum(n_reviews + 1), 0) + {UNLISTED_WORKS}"
    ).first()[0]
    targets = edges.groupBy("target", "work").agg(
        expr("sum(n_pushes) AS n_pushes"),
        expr("percentile_approx(breadth, 0.5) AS median"),
    )
    share_expr = f"(n_reviews - n_pushes + 1) / {smoothed_total} AS share"
    targets = materialize(
        targets.join(popularity, "work").selectExpr("target", "median", share_expr)
    )
    hits = materialize(spread_join(edges, targets, "target", by="spree"))

    linking_edges = hits.filter(f"breadth < {LINKING_BREADTH} * median").selectExpr(
        "spree AS src", "target AS dst"
    )
    components = materialize(
        connected_components(
            hits.selectExpr("target AS node").distinct(), linking_edges
        )
    )
    hits = materialize(
        spread_join(hits, components.toDF("target", "label"), "target", by="spree"),
        replacing=hits,
    )
    overlaps = hits.groupBy("spree", "label").agg(
        expr("count(*) AS n_hit"),
        expr("sum(ln(-expm1(-breadth * share))) AS log_chance"),
    )
    with_sizes = spread_join(
        overlaps,
        components.groupBy("label").count(),
        "label",
        by="spree",
        keys_like=hits,
    )
    log_n_subsets = "count * ln(count) - n_hit * ln(n_hit) - (count - n_hit) * ln(greatest(count - n_hit, 1))"
    scores = with_sizes.selectExpr(
        "spree", "label", f"exp(least(log_chance + {log_n_subsets}, 0)) AS chance"
    )
    return spread_join(
        hits, materialize(scores), ["spree", "label"], by="target"
    ).select("spree", "target", "chance")
