"""The k-core of the bipartite customer-product review graph."""

from pyspark.sql import DataFrame

from shelfwork.audiences.overlap import audiences
from shelfwork.graph.algorithms import k_core


def find_dense_core(review: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the customers and products in the largest subgraph where each has at least ``min_degree`` neighbors."""
    # Prefix ids with the node type so that customer and product ids cannot collide.
    edges = audiences(review).selectExpr(
        "concat('c', member) AS src", "concat('p', asin) AS dst"
    )
    return k_core(edges, min_degree).selectExpr(
        "if(node LIKE 'c%', 'customer', 'product') AS kind",
        "substr(node, 2) AS member_id",
        "degree",
    )
