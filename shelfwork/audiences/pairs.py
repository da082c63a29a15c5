"""Find pairs of products that share customers.

Both similarity joins are exact and use prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity
Search", 2007). Each audience is ordered by ascending ``breadth``, the customer's product count. Its *tail* is the
longest suffix that could not meet the thresholds even if fully shared, and the rest is its *prefix*. A qualifying
pair must therefore share a customer that is in both prefixes. High-degree accounts fall into the tails, where they
generate no candidate pairs but still contribute to the scores of other candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from shelfwork.audiences import overlap
from shelfwork.audiences.overlap import PAIR
from shelfwork.functions.numeric import SCORE_PLACES
from shelfwork.operators.joins import N_ROWS, spread_join
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize, materialize_and_measure

# Tolerance on the pruning bounds, so that rounding errors cannot exclude a pair that is exactly on a threshold.
_EPSILON = 1e-6

_WEIGHT = "1 / (breadth - 1)"


def co_reviewed_products(
    review: DataFrame, min_affinity: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Return product pairs with at least ``min_shared`` shared customers and ``min_affinity`` affinity.

    A shared customer with k products adds 1 / (k - 1) to ``affinity``. Each review therefore adds at most 1 in total
    across its product's pairs, so the output size is linear in the input size.
    """
    members = overlap.build_customer_sets(review, overlap.linking_members)
    threshold = min_affinity - _EPSILON
    tails = (
        overlap.cumulative_sums_by_breadth(members, tail_size="1", tail_weight=_WEIGHT)
        .selectExpr(
            "*", f"tail_size < {min_shared} OR tail_weight < {threshold} AS in_tail"
        )
        .groupBy("asin")
        .agg(
            expr("max(if(in_tail, 0, breadth)) AS prefix_end"),
            expr("max(if(in_tail, tail_size, 0)) AS tail_size"),
            expr("max(if(in_tail, tail_weight, 0)) AS tail_weight"),
            expr(f"max(tail_size) AS {N_ROWS}"),
        )
        .filter("prefix_end > 0")
    )
    # A customer in more than TILE_SIDE prefixes has breadth > TILE_SIDE, so each of them has prefix_end > TILE_SIDE.
    tails, n_long_prefixes = materialize_and_measure(
        tails, f"count_if(prefix_end > {overlap.TILE_SIDE})"
    )
    may_be_skewed = n_long_prefixes > overlap.TILE_SIDE
    members = materialize(
        spread_join(members, tails.drop(N_ROWS), "asin", by="member", keys_like=tails)
    )

    # Any shared customer that is not in both prefixes is in the tail of the product with the lower prefix_end.
    prefixes = members.filter("breadth <= prefix_end")
    bound_columns = ["prefix_end", "asin", "tail_size", "tail_weight"]
    candidates = materialize(
        overlap.meeting(
            prefixes, prefixes, ["member", "breadth"], bound_columns, may_be_skewed
        )
        .filter("asin_a < asin_b")
        .groupBy(*PAIR, expr("least(a, b) AS shorter"))
        .agg(expr("count(*) AS n_shared"), expr(f"sum({_WEIGHT}) AS affinity"))
        .filter(
            f"n_shared + shorter.tail_size >= {min_shared} AND affinity + shorter.tail_weight >= {threshold}"
        )
        .select(*PAIR, "shorter.asin", "n_shared", "affinity")
    )
    probes = members.filter("breadth > prefix_end")
    probe_counts = tails.selectExpr("asin", f"tail_size AS {N_ROWS}")
    tail_matches = overlap.probe_shared_members(
        candidates, probes, members, probe_counts=probe_counts, member_counts=tails
    )
    return (
        union_all(
            candidates.drop("asin"),
            tail_matches.selectExpr(*PAIR, "1L AS n_shared", f"{_WEIGHT} AS affinity"),
        )
        .groupBy(*PAIR)
        .agg(
            expr("sum(n_shared) AS n_shared"),
            expr(f"round(sum(affinity), {SCORE_PLACES}) AS affinity"),
        )
        .filter(f"n_shared >= {min_shared} AND affinity >= {min_affinity}")
    )


def similar_audiences(
    review: DataFrame, min_overlap: float = 0.5, min_shared: int = 5
) -> DataFrame:
    """Return product pairs that meet the thresholds for shared customers and Jaccard similarity (``overlap``)."""
    all_members = overlap.build_customer_sets(review)
    members = overlap.linking_members(all_members)
    threshold = max(min_overlap - _EPSILON, _EPSILON**3)
    prefix_levels = (
        overlap.cumulative_sums_by_breadth(members, n_left="1")
        .join(all_members.groupBy("asin").agg(expr("count(*) AS size")), "asin")
        .filter(f"n_left >= greatest({min_shared}, {threshold} * size)")
    )
    prefixes = materialize(
        spread_join(members, prefix_levels, ["asin", "breadth"], by="member")
    )

    # Positional filter: the intersection cannot exceed either product's remaining members from the first match on,
    # which is stricter for the smaller product. Size filter: the larger product is at most one size band above it.
    band_expr = f"floor(ln(size) / -ln({threshold}))"
    larger = prefixes.selectExpr("*", f"{band_expr} AS band")
    smaller = prefixes.filter(f"n_left * (1 + {threshold}) >= 2 * {threshold} * size")
    smaller = smaller.selectExpr(
        "*", f"explode(array({band_expr}, {band_expr} + 1)) AS band"
    )
    candidates = materialize(
        overlap.meeting(smaller, larger, ["member", "band"], ["size", "n_left"])
        .filter("a.size < b.size OR a.size = b.size AND asin_a < asin_b")
        .filter(
            f"least(a.n_left, b.n_left) * (1 + {threshold}) >= {threshold} * (a.size + b.size)"
        )
        .select(least(*PAIR), greatest(*PAIR), "asin_a", expr("a.size + b.size"))
        .toDF(*PAIR, "asin", "both_sizes")
        .distinct()
    )
    counts = (
        overlap.probe_shared_members(candidates, members, members)
        .groupBy(*PAIR)
        .agg(expr("count(*) AS n_shared"))
    )
    return (
        counts.join(candidates, list(PAIR))
        .selectExpr(*PAIR, "n_shared", "n_shared / (both_sizes - n_shared) AS overlap")
        .filter(f"n_shared >= {min_shared} AND overlap >= {min_overlap}")
    )


def similar_edge_evidence(
    product_similar: DataFrame,
    product: DataFrame,
    product_category: DataFrame,
    review: DataFrame,
) -> DataFrame:
    """Annotate edges between known products with mutual and same-group flags and shared category/reviewer counts."""
    # The evidence is symmetric, so compute it once per undirected pair.
    canonical_edges = product_similar.filter("asin != similar_asin").selectExpr(
        "least(asin, similar_asin) AS asin_a",
        "greatest(asin, similar_asin) AS asin_b",
        "asin < similar_asin AS is_forward",
    )
    groups = product.select("asin", "group_name")
    edges = spread_join(
        canonical_edges, groups.toDF("asin_a", "group_a"), "asin_a", by="asin_b"
    )
    edges = spread_join(
        edges,
        groups.toDF("asin_b", "group_b"),
        "asin_b",
        by="asin_a",
        keys_like=canonical_edges,
    )

    # A pair has at most two edges, so partial aggregation in the join stage would use memory and remove few rows.
    pairs = materialize(
        edges.repartition(*PAIR)
        .groupBy(*PAIR, expr("group_a = group_b"))
        .agg(expr("count_if(is_forward)"), expr("count_if(NOT is_forward)"))
        .toDF(*PAIR, "same_group", "n_forward", "n_backward")
    )
    member_sets = {
        "n_shared_categories": overlap.build_category_sets(product_category),
        "n_shared_reviewers": overlap.build_customer_sets(
            review, overlap.linking_members
        ),
    }
    evidence = pairs.join(
        overlap.count_shared_members(pairs, keys_like=canonical_edges, **member_sets),
        list(PAIR),
        "left",
    )
    return (
        evidence.fillna(0)
        .selectExpr("*", "explode(sequence(1, n_forward + n_backward)) AS edge_no")
        .selectExpr(
            "if(edge_no <= n_forward, asin_a, asin_b) AS asin",
            "if(edge_no <= n_forward, asin_b, asin_a) AS similar_asin",
            "n_forward > 0 AND n_backward > 0 AS mutual",
            "same_group",
            *member_sets,
        )
    )
