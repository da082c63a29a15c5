"""Graph algorithms on ``(src, dst)`` edges and ``node`` rows.

Intermediate results are materialized to tables, so an executor failure only loses the work since the last write.
Skew from high-degree nodes is handled by salting in joins and by map-side combining in aggregations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from shelfwork.operators.hierarchy import find_roots
from shelfwork.operators.joins import repeated_join, spread_join, two_sided_salted_join
from shelfwork.operators.ranking import first_per_key, union_all
from shelfwork.operators.scratch import materialize, materialize_and_measure

LABEL_ITERATIONS_PER_WRITE = 5

# BFS iterations between path doubling attempts. The lower value applies after a successful attempt.
PLAIN_SEARCH_STEPS = 16
SHORTCUT_SEARCH_STEPS = 2

# The path doubling join is limited to this many rows or the graph's edge count, whichever is larger.
MIN_SHORTCUT_BUDGET = 10_000_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with the smallest node id in its weakly connected component as its ``label``.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees to their roots.
    The graph halves at least every two iterations, regardless of its diameter.
    """
    root_mappings = []
    edges, n_edges = materialize_and_measure(_undirected(edges), "count(*)")
    while n_edges:
        roots = find_roots(
            edges.groupBy(expr("src AS node")).agg(expr("min(dst) AS next"))
        )
        root_mappings.append(roots)
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "src", roots, by="dst"),
            "dst",
            roots,
            by="src",
            keys_like=edges,
        )
        edges, n_edges = materialize_and_measure(
            _undirected(contracted), "count(*)", replacing=edges
        )

    labels = nodes.selectExpr("node", "node AS label")
    for roots in root_mappings:
        labels = _replace_with_roots(labels, "label", roots, by="node")
    return labels


def propagate_labels(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Run label propagation: each node repeatedly takes the most frequent ``label`` of itself and its neighbours.

    Labels are initialized to the node ids, and ties are broken by the smallest label.
    """
    adjacency = materialize(
        union_all(
            _symmetrize_edges(_undirected(edges)),
            nodes.selectExpr("node AS src", "node AS dst"),
        )
    )
    labels = checkpoint = nodes.selectExpr("node", "node AS label")
    with repeated_join(adjacency, "src", by="dst") as join_edges:
        for iteration in range(1, iterations + 1):
            label_counts = (
                join_edges(labels.selectExpr("node AS src", "label"))
                .groupBy("dst", "label")
                .count()
            )
            labels = label_counts.groupBy(expr("dst AS node")).agg(
                expr("min(struct(-count, label)).label AS label")
            )
            if iteration % LABEL_ITERATIONS_PER_WRITE == 0 or iteration == iterations:
                labels = checkpoint = materialize(labels, replacing=checkpoint)
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's PageRank ``score``. Scores of dangling nodes are redistributed evenly to all nodes."""
    n_nodes = max(nodes.count(), 1)
    out_degree_increments = union_all(
        nodes.selectExpr("node", "0 AS n_out"),
        edges.selectExpr("src AS node", "1 AS n_out"),
    )
    initial_scores = out_degree_increments.groupBy("node").agg(
        expr("sum(n_out) AS n_out"), lit(1 / n_nodes).alias("score")
    )
    dangling_mass_sql = "sum(if(n_out = 0, score, 0))"
    scores, dangling_mass = materialize_and_measure(initial_scores, dangling_mass_sql)
    with repeated_join(edges, "src", by="dst") as join_edges:
        for _ in range(iterations):
            contributions = scores.selectExpr(
                "node AS src", "try_divide(score, n_out) AS inflow"
            )
            inflows = join_edges(contributions).selectExpr(
                "dst AS node", "0L AS n_out", "inflow"
            )
            base_score = (1 - damping + damping * dangling_mass) / n_nodes
            updated_scores = (
                inflows.union(scores.selectExpr("node", "n_out", "0D"))
                .groupBy("node")
                .agg(
                    expr("sum(n_out) AS n_out"),
                    expr(f"{base_score}D + {damping}D * sum(inflow) AS score"),
                )
            )
            scores, dangling_mass = materialize_and_measure(
                updated_scores, dangling_mass_sql, replacing=scores
            )
    return scores.drop("n_out")


def count_triangles(edges: DataFrame) -> DataFrame:
    """Compute ``degree`` and ``n_triangles`` for each non-isolated node, treating edges as undirected.

    Edges are oriented from lower to higher degree, which bounds each adjacency list by ``sqrt(2 * n_edges)``.
    A hub's list is nearly empty, which avoids enumerating all pairs of its neighbours.
    """
    undirected_edges = materialize(_undirected(edges))
    degrees = materialize(_degrees(_symmetrize_edges(undirected_edges)))
    with_degrees = spread_join(
        undirected_edges, degrees.toDF("src", "src_degree"), "src", by="dst"
    )
    with_degrees = spread_join(
        with_degrees,
        degrees.toDF("dst", "dst_degree"),
        "dst",
        by="src",
        keys_like=undirected_edges,
    )
    oriented_edges = with_degrees.selectExpr(
        "if(src_degree <= dst_degree, src, dst) AS low",
        "if(src_degree <= dst_degree, dst, src) AS high",
    )
    adjacency = materialize(
        oriented_edges.groupBy("low").agg(expr("collect_list(high) AS above_low"))
    )

    candidate_edges = adjacency.selectExpr("*", "explode(above_low) AS middle")
    triangle_nodes = (
        spread_join(
            candidate_edges,
            adjacency.toDF("middle", "above_middle"),
            "middle",
            by="low",
        )
        .selectExpr(
            "low", "middle", "explode(array_intersect(above_low, above_middle)) AS high"
        )
        .selectExpr("explode(array(low, middle, high)) AS node")
    )
    counts = triangle_nodes.groupBy("node").agg(expr("count(*) AS n_triangles"))
    return degrees.join(counts, "node", "left").fillna(0, ["n_triangles"])


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the nodes of the largest subgraph whose degrees are all at least ``k``, with their ``degree`` in it.

    ``edges`` must contain each undirected edge once. Nodes with degree below ``k`` are pruned until none remain.
    Each iteration rewrites only the remaining nodes' degrees and traverses only the pruned nodes' edges.
    """
    symmetric_edges = _symmetrize_edges(edges)
    is_below_k = f"degree < {k}"
    degrees, n_below_k = materialize_and_measure(
        _degrees(symmetric_edges), f"count_if({is_below_k})"
    )
    with repeated_join(symmetric_edges, "src", by="dst") as join_edges:
        while n_below_k:
            decrements = join_edges(
                degrees.filter(is_below_k).selectExpr("node AS src")
            ).selectExpr("dst", "-1L")
            remaining = (
                degrees.filter(f"NOT {is_below_k}").union(decrements).groupBy("node")
            )
            remaining = remaining.agg(expr("sum(degree) AS degree")).filter(
                "degree > 0"
            )
            degrees, n_below_k = materialize_and_measure(
                remaining, f"count_if({is_below_k})", replacing=degrees
            )
    return degrees


def nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest ``target`` and its distance in ``hops`` for each node that can reach one of ``targets``.

    Runs a multi-source BFS backwards from the targets, breaking ties by the smallest target id. If it converges
    slowly, the unvisited graph is mostly chains, so path doubling is used to double the distance per iteration.
    """
    visited = materialize(targets.selectExpr("node", "0 AS hops", "node AS target"))
    paths = edges.selectExpr("src", "dst", "1 AS length")
    stride = 1
    n_steps = PLAIN_SEARCH_STEPS
    depth = 0
    while True:
        with repeated_join(paths, "dst", by="src") as join_paths:
            for _ in range(n_steps):
                frontier = visited.filter(f"hops = {depth}").withColumnRenamed(
                    "node", "dst"
                )
                candidates = join_paths(frontier).selectExpr(
                    "src AS node", "hops + length AS hops", "target"
                )
                nearest = first_per_key(
                    visited.union(candidates), ["node"], ["hops", "target"]
                )
                depth += stride
                visited, frontier_size = materialize_and_measure(
                    nearest, f"count_if(hops = {depth})", replacing=visited
                )
                if not frontier_size:
                    return visited

        unvisited_paths = spread_join(
            paths, visited.selectExpr("node AS src"), "src", "left_anti", by="dst"
        )
        paths = materialize(unvisited_paths, replacing=paths)
        if _count_path_extensions(paths, stride) <= max(
            edges.count(), MIN_SHORTCUT_BUDGET
        ):
            paths = materialize(_double_paths(paths, stride), replacing=paths)
            stride = 2 * stride
            n_steps = SHORTCUT_SEARCH_STEPS
        else:
            n_steps = PLAIN_SEARCH_STEPS


def _undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def _degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(expr("src AS node")).agg(expr("count(*) AS degree"))


def _replace_with_roots(
    rows: DataFrame,
    column: str,
    roots: DataFrame,
    by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.selectExpr(f"node AS {column}", "root")
    joined = spread_join(rows, lookup, column, "left", by=by, keys_like=keys_like)
    return joined.withColumn(column, coalesce("root", column)).select(rows.columns)


def _count_path_extensions(paths: DataFrame, stride: int) -> float:
    """Count the rows that the join in ``_double_paths`` would produce."""
    endpoints = paths.selectExpr(
        f"stack(2, src, 1D, 0D, dst, 0D, double(length = {stride})) AS (node, leaving, entering)"
    )
    counts_by_node = endpoints.groupBy("node").agg(
        expr("sum(entering) * sum(leaving) AS n_through")
    )
    return counts_by_node.selectExpr("coalesce(sum(n_through), 0)").first()[0]


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Compute all shortest paths up to length ``2 * stride`` from those up to length ``stride``."""
    prefixes = paths.filter(f"length = {stride}").selectExpr("src", "dst AS via")
    suffixes = paths.selectExpr("src AS via", "dst", "length")
    extended = two_sided_salted_join(
        prefixes, suffixes, "via", left_by="src", right_by="dst"
    ).filter("src != dst")
    all_paths = union_all(
        paths, extended.selectExpr("src", "dst", f"{stride} + length AS length")
    )
    return all_paths.groupBy("src", "dst").agg(expr("min(length) AS length"))
