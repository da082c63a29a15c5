"""Compute link counts and connectivity for vectors in dense cells without materializing all pairs.

Cells are split into tiles of bounded size. Each tile is verified with one matrix product and emits only link counts
and a spanning forest. Vectors within half the threshold angle of a cluster's centroid form a clique, whose links are
counted without pairwise comparisons. This keeps the cost linear for large groups of near-duplicates.
"""

from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, posexplode, try_divide

from shelfwork.llm.components import label_components, lowest_reachable
from shelfwork.llm.lattice import N_PROBES, cells_collide
from shelfwork.llm.tasks import Columns, map_groups
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize, materialize_and_measure

# Approximate number of nodes on each side of a tile: home nodes as rows, probing nodes as columns.
TILE_SIDE = 128

_ROUNDING = 1e-9


def find_links_in_dense_cells(
    nodes: DataFrame, threshold: float, side: int
) -> DataFrame:
    """Return ``(src, dst)`` edges connecting all linked ``nodes``; ``n_links`` sums to each src's link count."""
    node_cells = nodes.select("node", "label", "cells")
    cliques = materialize(
        _find_cliques(nodes, visits(node_cells).filter("is_home"), threshold, side)
    )
    clique_members = cliques.selectExpr("src AS node", "dst AS clique")
    tiles = _tiles(
        materialize(visits(node_cells.join(clique_members, "node", "left"))), side
    ).join(nodes, "node")
    tile_keys = ["label", "n_dimensions", "table", "cell", "row", "column"]
    verified_links = map_groups(
        tiles,
        tile_keys,
        partial(_verify_tile, threshold=threshold),
        "src long, dst long, n_links long",
    )
    return materialize(verified_links).union(cliques)


def visits(nodes: DataFrame) -> DataFrame:
    """Explode each node's ``cells`` into one row per probe, with cell ids scoped by ``label``."""
    return nodes.select("*", posexplode("cells")).selectExpr(
        *nodes.drop("label", "cells").columns,
        f"int(pos DIV {N_PROBES}) AS table",
        "xxhash64(label, table, col) AS cell",
        f"pos % {N_PROBES} = 0 AS is_home",
    )


def normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors in double precision. They must be non-zero and have the same dimension."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_cliques(
    nodes: DataFrame, home_probes: DataFrame, threshold: float, side: int
) -> DataFrame:
    """Return each clique member as ``src``, the clique's minimum node as ``dst``, and the member's ``n_links`` in it.

    A cluster (``crowd``) holds the home nodes of cells too large for one tile. Cells sharing a home node are merged.
    """
    cell_stats = home_probes.groupBy("cell").agg(
        F.min("node").alias("leader"), count("*").alias("n_residents")
    )
    dense_cells, n_dense_cells = materialize_and_measure(
        cell_stats.filter(f"n_residents > {side}"), "count(*)"
    )
    if not n_dense_cells:
        return dense_cells.selectExpr("leader AS src", "leader AS dst", "0L AS n_links")
    leaders_by_node = spread_join(home_probes, dense_cells, "cell", by="node").groupBy(
        "node"
    )
    leaders_by_node = materialize(
        leaders_by_node.agg(collect_set("leader").alias("leaders"))
    )
    leader_edges = materialize(
        leaders_by_node.selectExpr(
            "explode(leaders) AS src", "array_min(leaders) AS dst"
        ).distinct()
    )
    clusters = leaders_by_node.selectExpr("node", "array_min(leaders) AS leader")
    clusters = materialize(
        spread_join(
            clusters,
            label_components(leader_edges).toDF("leader", "lowest"),
            "leader",
            "left",
            by="node",
        )
        .join(nodes, "node")
        .selectExpr(
            "node",
            "n_copies",
            "coalesce(lowest, leader) AS crowd",
            "cast(embedding AS array<double>) vector",
        )
        .withColumn("norm", F.sqrt(_dot("vector", "vector")))
    )
    centroids = (
        clusters.select("crowd", "norm", posexplode("vector"))
        .groupBy("crowd", "pos")
        .agg(expr("avg(try_divide(col, norm)) AS mean"))
        .groupBy("crowd")
        .agg(expr("sort_array(collect_list(struct(pos, mean))).mean AS centre"))
    )
    cosine = try_divide(
        _dot("vector", "centre"), col("norm") * F.sqrt(_dot("centre", "centre"))
    )
    is_near_centroid = cosine.between(
        sqrt((1 + threshold) / 2) + _ROUNDING, 1 + _ROUNDING
    )
    members = spread_join(clusters, materialize(centroids), "crowd", by="node").filter(
        is_near_centroid
    )
    members = materialize(members.select("crowd", "node", "n_copies"))
    clique_stats = members.groupBy("crowd").agg(
        F.min("node").alias("dst"), F.sum("n_copies").alias("n_vectors")
    )
    joined = spread_join(members, materialize(clique_stats), "crowd", by="node")
    return joined.selectExpr("node AS src", "dst", "n_vectors - n_copies AS n_links")


def _tiles(visits: DataFrame, side: int) -> DataFrame:
    """Assign nodes to tiles: each home node to a row of its cell's tile grid, and each probing node to a column.

    Clique members get negative row and column indices. In a cell with only one clique, tiles where both indices are
    negative are skipped.
    """
    grids = visits.groupBy("cell").agg(
        expr(f"ceil(count_if(is_home AND clique IS NULL) / {side}) AS row_end"),
        expr(f"ceil(count_if(clique IS NULL) / {side}) AS column_end"),
        expr(f"-ceil(count_if(is_home AND clique IS NOT NULL) / {side}) AS row_start"),
        expr(f"-ceil(count(clique) / {side}) AS column_start"),
        expr("if(min(clique) = max(clique), min(clique), NULL) AS only_clique"),
        expr("any(is_home) AND min(node) < max(node) AS has_pair"),
    )
    assignments = spread_join(
        visits, materialize(grids.filter("has_pair")), "cell", by="node"
    )
    for axis in ("row", "column"):
        bucket = f"pmod(xxhash64(node), greatest(if(clique IS NULL, {axis}_end, -{axis}_start), 1))"
        own_index = f"{bucket} + if(clique IS NULL, 0, {axis}_start)"
        paired_indices = f"array_remove(sequence(if(clique = only_clique, 0, {axis}_start), {axis}_end), {axis}_end)"
        assignments = assignments.selectExpr(
            "*", f"{own_index} AS own_{axis}", f"{paired_indices} AS {axis}s"
        )
    probe_tiles = "transform(rows, row -> struct(row, own_column AS column))"
    home_tiles = "if(is_home, transform(columns, column -> struct(own_row AS row, column)), array())"
    return assignments.selectExpr(
        "*", f"inline(array_union({probe_tiles}, {home_tiles})) AS (row, column)"
    ).selectExpr(
        *visits.columns,
        "row",
        "column",
        "is_home AND row = own_row AS resides",
        "column = own_column AS visits",
    )


def _verify_tile(tile: pa.Table, threshold: float) -> Columns:
    """Return each linked node in a tile, its lowest reachable node in the tile, and its deduplicated link count.

    To avoid double counting, a link is counted only in the first hash table where its endpoints collide. If each
    endpoint probes the other's home cell, it is counted in the home cell of the lower node.
    """
    nodes, n_copies, is_home = (
        tile[name].to_numpy() for name in ("node", "n_copies", "is_home")
    )
    unit_vectors = normalize_vectors(tile["embedding"].combine_chunks())
    cliques = pc.coalesce(tile["clique"], nodes).to_numpy()
    home_indices = np.flatnonzero(tile["resides"].to_numpy())
    probe_indices = np.flatnonzero(tile["visits"].to_numpy())
    is_link = (
        unit_vectors[home_indices] @ unit_vectors[probe_indices].T >= threshold
    ) & (cliques[home_indices, None] != cliques[probe_indices])
    rows, columns = np.nonzero(
        is_link
        & ((nodes[home_indices, None] < nodes[probe_indices]) | ~is_home[probe_indices])
    )
    left = home_indices[rows]
    right = probe_indices[columns]

    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1, N_PROBES)
    table = tile["table"][0].as_py()
    for earlier_table in range(table):
        is_new = ~cells_collide(cells[left, earlier_table], cells[right, earlier_table])
        left, right = left[is_new], right[is_new]
    is_canonical_cell = (nodes[left] < nodes[right]) | (
        cells[right, table, :1] != cells[left, table]
    ).all(axis=1)
    left = left[is_canonical_cell]
    right = right[is_canonical_cell]

    n_links = np.bincount(
        np.append(left, right), n_copies[np.append(right, left)], len(tile)
    ).astype(np.int64)
    roots = nodes[lowest_reachable(len(tile), left, right)]
    return nodes[n_links > 0], roots[n_links > 0], n_links[n_links > 0]


def _dot(left: str, right: str) -> Column:
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, product) -> total + product)"
    )
