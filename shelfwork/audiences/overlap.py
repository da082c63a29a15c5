"""Helpers for comparing the member sets of two products, represented as distinct ``(asin, member)`` rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from shelfwork.operators.grouping import Step, with_key_totals
from shelfwork.operators.joins import (
    N_ROWS,
    repartition_with_salt,
    is_broadcastable,
    spread_join,
    two_sided_salted_join,
)
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize

PAIR = ("asin_a", "asin_b")

TILE_SIDE = 1000


def audiences(review: DataFrame) -> DataFrame:
    """Return each product's distinct customers as ``(asin, member)`` rows."""
    return materialize(
        review.selectExpr("asin", "customer_id AS member").dropna().distinct()
    )


def build_customer_sets(
    review: DataFrame, keep: Step = lambda members: members
) -> DataFrame:
    """Return each product's distinct customers with a numeric ``member`` id and their product count as ``breadth``.

    ``keep`` filters the rows before they are materialized, so later passes do not scan rows they would discard.
    """
    valid_reviews = review.select("asin", "customer_id").dropna()
    members = with_key_totals(
        valid_reviews,
        "customer_id",
        "member",
        keys_like=valid_reviews,
        breadth="count(*)",
    )
    return materialize(
        keep(members.select("asin", "member", "breadth")), compression="zstd"
    )


def build_category_sets(product_category: DataFrame) -> DataFrame:
    """Return each product's distinct linked categories as ``(asin, member)`` rows."""
    return materialize(
        product_category.selectExpr("asin", "category_id AS member").distinct()
    )


def linking_members(members: DataFrame) -> DataFrame:
    """Filter the output of ``build_customer_sets`` to members that appear in more than one set."""
    return members.filter("breadth > 1")


def cumulative_sums_by_breadth(members: DataFrame, **value_exprs: str) -> DataFrame:
    """For each product and breadth, sum each named expression over the members with at least that breadth.

    The breadths of a product's members sum to at most the total row count, so even the largest
    product has few distinct breadths and its window partition stays small.
    """
    breadth_counts = members.groupBy("asin", "breadth").count()
    window_clause = "OVER (PARTITION BY asin ORDER BY breadth DESC)"
    sum_exprs = (
        f"sum(count * ({sql})) {window_clause} AS {name}"
        for name, sql in value_exprs.items()
    )
    return breadth_counts.selectExpr("asin", "breadth", *sum_exprs)


def meeting(
    first: DataFrame,
    second: DataFrame,
    on: list[str],
    columns: list[str],
    may_crowd: bool = True,
) -> DataFrame:
    """Join two product DataFrames into ``(asin_a, asin_b)`` pairs, with their ``columns`` in structs ``a`` and ``b``.

    When many products are similar, a join key can be skewed on both sides. Its pairs are then split across tasks in
    tiles of about ``TILE_SIDE`` products per side. If no key can exceed that size, set ``may_crowd=False`` to skip
    skew detection; identical inputs then also share one scan and one shuffle.
    """
    projections = {
        side: [*on, f"asin AS asin_{side}", f"struct({', '.join(columns)}) AS {side}"]
        for side in "ab"
    }
    if not may_crowd:
        return first.selectExpr(*projections["a"]).join(
            second.selectExpr(*projections["b"]), on
        )
    tagged_keys = first.select(*on, lit("a").alias("side")).union(
        second.select(*on, lit("b"))
    )
    n_tiles = (
        expr(f"ceil(count_if(side = '{side}') / {TILE_SIDE}) AS n_tiles_{side}")
        for side in "ab"
    )
    skewed_keys = materialize(
        tagged_keys.groupBy(*on)
        .agg(*n_tiles)
        .filter("greatest(n_tiles_a, n_tiles_b) > 1")
    )
    first, second = (
        spread_join(df, skewed_keys, on, "left", by="asin")
        .fillna(1, ["n_tiles_a", "n_tiles_b"])
        .filter(f"n_tiles_{other_side} > 0")
        .selectExpr(
            *projections[side],
            f"pmod(xxhash64(asin), n_tiles_{side}) AS tile_{side}",
            f"explode(sequence(0, n_tiles_{other_side} - 1)) AS tile_{other_side}",
        )
        for df, side, other_side in ((first, "a", "b"), (second, "b", "a"))
    )
    return first.join(second, [*on, "tile_a", "tile_b"])


def probe_shared_members(
    pairs: DataFrame,
    probes: DataFrame,
    members: DataFrame,
    extra_keys: Sequence[str] = (),
    *,
    probe_counts: DataFrame | None = None,
    member_counts: DataFrame | None = None,
) -> DataFrame:
    """For each pair, return the ``probes`` of its probe-side product (``asin``) that the other product also has.

    Members must also match on ``extra_keys``. Pass per-product ``probe_counts`` and ``member_counts``, as
    ``(asin, N_ROWS)``, to skip the scans that detect skewed products.
    """
    pairs = pairs.selectExpr(
        "asin", "if(asin = asin_a, asin_b, asin_a) AS other", "asin = asin_a AS asks_a"
    )
    lookups = two_sided_salted_join(
        pairs,
        probes,
        "asin",
        left_by="other",
        right_by="member",
        right_like=probe_counts,
    )
    lookups = lookups.withColumnRenamed("asin", "asker").withColumnRenamed(
        "other", "asin"
    )
    combined = lookups.unionByName(
        members.select("asin", "member", *extra_keys), allowMissingColumns=True
    )
    if member_counts is None or is_broadcastable(members):
        keys_like = members.select("asin").union(pairs.select("other"))
    else:
        keys_like = member_counts.select("asin", N_ROWS).union(
            pairs.select("other", lit(1))
        )

    # Use a window because a join would shuffle a pair's probes by member, each with its own copy of the pair.
    combined, salted_keys = repartition_with_salt(
        combined, "asin", by="member", keys_like=keys_like
    )
    partition_by = ", ".join(["member", *extra_keys, *salted_keys])
    flagged = combined.withColumn(
        "is_held", expr(f"any(asker IS NULL) OVER (PARTITION BY {partition_by})")
    )
    return flagged.filter("is_held AND asker IS NOT NULL").selectExpr(
        "asin",
        "if(asks_a, asker, asin) AS asin_a",
        "if(asks_a, asin, asker) AS asin_b",
        *probes.drop("asin").columns,
    )


def count_shared_members(
    pairs: DataFrame, *, keys_like: DataFrame | None = None, **member_sets: DataFrame
) -> DataFrame:
    """Count each pair's shared members per named set in one combined search. Pairs with no overlap are omitted."""
    members = union_all(
        *(
            df.selectExpr("asin", "member", f"{kind} AS kind")
            for kind, df in enumerate(member_sets.values())
        )
    )
    count_exprs = (
        expr(f"count_if(kind = {kind}) AS {name}")
        for kind, name in enumerate(member_sets)
    )
    return (
        intersect_member_sets(pairs, members, ["kind"], keys_like=keys_like)
        .groupBy(*PAIR)
        .agg(*count_exprs)
    )


def intersect_member_sets(
    pairs: DataFrame,
    members: DataFrame,
    extra_keys: Sequence[str] = (),
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pair and shared member. The cost per pair is proportional to the size of its smaller set.

    ``keys_like`` is used to detect skewed products that appear in many pairs, as in ``spread_join``.
    """
    pairs = pairs.select(*PAIR)
    sizes = materialize(members.groupBy("asin").agg(count("*").alias(N_ROWS)))
    keys_like = pairs if keys_like is None else keys_like
    with_sizes = spread_join(
        pairs,
        sizes.toDF("asin_a", "size_a"),
        "asin_a",
        by="asin_b",
        keys_like=keys_like,
    )
    with_sizes = spread_join(
        with_sizes,
        sizes.toDF("asin_b", "size_b"),
        "asin_b",
        by="asin_a",
        keys_like=keys_like,
    )
    probe_pairs = materialize(
        with_sizes.selectExpr(*PAIR, "if(size_a <= size_b, asin_a, asin_b) AS asin")
    )
    return probe_shared_members(
        probe_pairs,
        members,
        members,
        extra_keys,
        probe_counts=sizes,
        member_counts=sizes,
    )
