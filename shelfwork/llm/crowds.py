"""Connect similar sets in oversized buckets without an all-pairs comparison and without missing a match.

Uses prefix filtering (Xiao et al., 2008), with shingles ordered from rare to common. The first shingle two sets share
bounds their overlap by what follows it in either set, so each set is indexed only under its few rarest shingles.
Texts that share only boilerplate then have no posting list in common. Near duplicates do, but one comparison with
the list's representative (its most typical member) connects them. Only the members left outside its component are
compared with the rest, in bounded-size tiles that emit a spanning forest instead of every matching pair.

Hot keys occur only in joins of two materialized tables, where adaptive query execution splits skewed partitions.
"""

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, count, dense_rank, desc, explode, expr

from shelfwork.llm.components import lowest_reachable
from shelfwork.llm.tasks import Columns, map_groups
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize

# Target number of shingles on each side of a tile, and the minimum that one set counts toward that target.
TILE_SHINGLES, LEAST_SET_WEIGHT = 250_000, 250

# Candidate groups with few tiles are split further for parallelism: n stripes hold at most this many sets times n^2.
SETS_PER_SQUARE = 12

_SHINGLES_PER_PRODUCT = 2048

Numbers = TypeVar("Numbers", Column, np.ndarray)

_TYPICALITY = "struct(reach / size, -node)"
_MAY_LINK = "size <= other.reach AND other.size <= reach"


def shared(rows: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs more than once, with that count as ``n_members``."""
    counts = (
        rows.groupBy(key).agg(count("*").alias("n_members")).filter("n_members > 1")
    )
    return rows.join(materialize(counts), key)


def build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a ``(shingle, node, size, reach)`` row for each shingle that could be the first shared with a similar set.

    ``reach`` is the maximum size of the other set in that case.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    postings = sets.selectExpr(
        "node",
        "hash(shingles) AS version",
        "bigint(size(shingles)) AS size",
        "shingles",
    )
    postings = postings.select(
        "node", "version", "size", explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("node", "version").orderBy(
        desc("n_members"), "shingle"
    )
    return (
        shared(postings, "shingle")
        .withColumn("n_following", dense_rank().over(frequency_window).cast("long"))
        .filter(f"n_following * {denominator} >= size * {numerator}")
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"n_following * {numerator + denominator} DIV {numerator} - size AS reach",
        )
    )


def pair_with_representatives(prefix_index: DataFrame) -> DataFrame:
    """Pair each posting list member (``src``) with the list's representative (``dst``) if their sizes allow a match."""
    representatives = prefix_index.groupBy("shingle").agg(
        expr(f"max_by(struct(node, size, reach), {_TYPICALITY}) AS other")
    )
    return (
        prefix_index.join(materialize(representatives), "shingle")
        .filter(_MAY_LINK)
        .selectExpr("node AS src", "other.node AS dst")
    )


def find_merge_candidates(prefix_index: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the sets that could still merge two components in ``labels``, by candidate group (``arena``).

    Within a group, sets outside the representative's component (``is_outsider``) are to be compared with the others.
    Posting lists with the same representative contain mostly the same sets, so they share their candidate groups.
    """
    labelled = materialize(
        prefix_index.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    shingle_stats = labelled.groupBy("shingle").agg(
        expr(f"max_by(struct(node, label), {_TYPICALITY}) AS leader"),
        expr("named_struct('size', min(size), 'reach', max(reach)) AS other"),
        expr("min(label) != max(label) AS is_divided"),
    )
    candidates = labelled.join(
        materialize(shingle_stats.filter("is_divided")), "shingle"
    ).filter(_MAY_LINK)

    # The smaller set of a matching pair has reach >= size, so two entries with reach < size are never compared.
    roles_expr = "stack(3, false, reach >= size, true, true, true, reach < size) AS (is_outsider, others_reach_own_size)"
    return (
        candidates.selectExpr("*", roles_expr)
        .filter("NOT is_outsider OR label != leader.label")
        .selectExpr(
            "struct(leader.node, others_reach_own_size) AS arena",
            "is_outsider",
            "node",
            "size",
        )
        .distinct()
    )


def link_merge_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return enough ``(src, dst)`` edges to connect all similar sets on opposite sides of each candidate group."""

    def count_stripes(side_predicate: str) -> Column:
        weight = f"if({side_predicate}, least(greatest(size, {LEAST_SET_WEIGHT}) / {TILE_SHINGLES}, 1), 0)"
        return expr(
            f"ceil(greatest(sum({weight}), sqrt(count_if({side_predicate}) / {SETS_PER_SQUARE})))"
        )

    grid_sizes = candidates.groupBy("arena").agg(
        count_stripes("is_outsider").alias("n_rows"),
        count_stripes("NOT is_outsider").alias("n_columns"),
    )
    tile_assignments = (
        spread_join(
            candidates,
            materialize(grid_sizes.filter("n_rows * n_columns > 0")),
            "arena",
            by="node",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, if(is_outsider, n_columns, n_rows) - 1)) AS across",
        )
        .withColumn(
            "row", expr("if(is_outsider, pmod(xxhash64(node), n_rows), across)")
        )
        .withColumn(
            "column", expr("if(is_outsider, across, pmod(xxhash64(node), n_columns))")
        )
    )
    tiles = tile_assignments.join(sets, "node").select(
        "arena", "row", "column", "is_outsider", "node", "shingles"
    )
    return map_groups(
        tiles,
        ["arena", "row", "column"],
        lambda tile: _build_spanning_forest(tile, threshold),
        "src long, dst long",
    )


def _build_spanning_forest(tile: pa.Table, threshold: Fraction) -> Columns:
    """Count overlaps between a tile's two sides with matrix products and return a spanning forest of the matches."""
    nodes = tile["node"].to_numpy()
    is_outsider = tile["is_outsider"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    shingles = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    set_indices = np.repeat(np.arange(len(nodes)), sizes)
    shared_shingles = np.intersect1d(
        shingles[is_outsider[set_indices]], shingles[~is_outsider[set_indices]]
    )
    is_shared = np.isin(shingles, shared_shingles)
    set_indices = set_indices[is_shared]
    shingle_indices = np.searchsorted(shared_shingles, shingles[is_shared])

    left = np.flatnonzero(is_outsider)
    right = np.flatnonzero(~is_outsider)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(nodes), min(_SHINGLES_PER_PRODUCT, len(shared_shingles) - start)),
            np.float32,
        )
        in_chunk = (start <= shingle_indices) & (
            shingle_indices < start + _SHINGLES_PER_PRODUCT
        )
        incidence[set_indices[in_chunk], shingle_indices[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    rows, columns = np.nonzero(
        is_similar(overlaps, sizes[left, None] + sizes[right], threshold)
    )
    roots = nodes[lowest_reachable(len(nodes), left[rows], right[columns])]
    return nodes[nodes != roots], roots[nodes != roots]


def is_similar(overlap: Numbers, size_sum: Numbers, threshold: Fraction) -> Numbers:
    """Check whether the Jaccard similarity of two sets is at least ``threshold``, using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )
