"""Analytics on the similar-product graph. Each result has one row per product.

Edges come from ``product_similar``, excluding self-loops and edges with an endpoint missing from ``product``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwork.graph import algorithms
from shelfwork.operators.hierarchy import find_roots
from shelfwork.operators.joins import spread_join
from shelfwork.operators.numbering import assign_range_blocks
from shelfwork.operators.ranking import first_per_key
from shelfwork.operators.scratch import materialize
from shelfwork.reports.sellers import better_ranked_pairs, top_sellers_by_group


@dataclass(frozen=True)
class ProductGraph:
    """A graph with products as ``(node, asin)`` rows and edges as ``(src, dst)`` rows.

    Numeric node ids preserve ASIN sort order and are much cheaper to shuffle in iterative algorithms.
    """

    nodes: DataFrame
    edges: DataFrame


def build_product_graph(product: DataFrame, product_similar: DataFrame) -> ProductGraph:
    """Assign a numeric node id to each product and map the valid edges to those ids."""
    asins = assign_range_blocks(product.select("asin"), "asin")
    nodes = materialize(
        asins.selectExpr("monotonically_increasing_id() AS node", "asin")
    )
    asin_edges = product_similar.filter("asin != similar_asin")
    edges = spread_join(
        asin_edges, nodes.toDF("src", "asin"), "asin", by="similar_asin"
    )
    edges = spread_join(
        edges,
        nodes.toDF("dst", "similar_asin"),
        "similar_asin",
        by="src",
        keys_like=asin_edges,
    )
    return ProductGraph(nodes, materialize(edges.select("src", "dst")))


def components(graph: ProductGraph) -> DataFrame:
    """Assign each product to its weakly connected component, identified by the component's smallest ASIN."""
    return _label_groups_by_asin(
        graph, algorithms.connected_components(graph.nodes, graph.edges), "component"
    )


def communities(graph: ProductGraph, iterations: int = 10) -> DataFrame:
    """Assign each product to a community, identified by an ASIN, using label propagation."""
    return _label_groups_by_asin(
        graph,
        algorithms.propagate_labels(graph.nodes, graph.edges, iterations),
        "community",
    )


def page_rank(
    graph: ProductGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank score over the similar-product edges."""
    scores = algorithms.page_rank(graph.nodes, graph.edges, iterations, damping)
    return graph.nodes.join(scores, "node").select("asin", "score")


def triangles(graph: ProductGraph) -> DataFrame:
    """Compute each product's degree, triangle count and local clustering coefficient."""
    counts = graph.nodes.join(
        algorithms.count_triangles(graph.edges), "node", "left"
    ).fillna(0)
    return counts.selectExpr(
        "asin",
        "degree",
        "n_triangles",
        "try_divide(2 * n_triangles, double(degree) * (degree - 1)) AS clustering",
    )


def hops_to_top_seller(
    graph: ProductGraph, product: DataFrame, k: int = 10
) -> DataFrame:
    """Find each product's nearest top-``k`` seller from any product group, and its distance in hops."""
    targets = graph.nodes.join(top_sellers_by_group(product, k), "asin", "left_semi")
    nearest = algorithms.nearest_targets(graph.edges, targets)
    nearest_sellers = spread_join(
        nearest, graph.nodes.toDF("target", "top_seller"), "target", by="node"
    )
    return graph.nodes.join(nearest_sellers, "node", "left").select(
        "asin", "hops", "top_seller"
    )


def better_seller_chains(product: DataFrame, product_similar: DataFrame) -> DataFrame:
    """From each product, follow the best-ranked similar product until the sales rank stops improving."""
    better_pairs = better_ranked_pairs(product, product_similar)
    candidates = better_pairs.selectExpr(
        "asin AS node", "similar_asin AS next", "sales_rank"
    )
    successors = materialize(
        first_per_key(candidates, ["node"], ["sales_rank", "next"]).drop("sales_rank")
    )
    ranks = product.selectExpr("asin AS root", "sales_rank AS root_rank")
    chains = spread_join(find_roots(successors), ranks, "root", by="node").join(
        successors, "node"
    )
    return product.join(
        chains.withColumnRenamed("node", "asin"), "asin", "left"
    ).selectExpr(
        "asin",
        "next AS next_asin",
        "coalesce(root, asin) AS final_asin",
        "coalesce(root_rank, sales_rank) AS final_rank",
        "coalesce(n_steps, 0) AS n_steps",
    )


def _label_groups_by_asin(
    graph: ProductGraph, labels: DataFrame, group_column: str
) -> DataFrame:
    labels = materialize(labels)
    sizes = labels.groupBy("label").agg(expr(f"count(*) AS {group_column}_size"))
    members = spread_join(
        labels,
        sizes.join(graph.nodes.toDF("label", group_column), "label"),
        "label",
        by="node",
    )
    return graph.nodes.join(members, "node").select(
        "asin", group_column, f"{group_column}_size"
    )
