"""Cluster near duplicates into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwork.graph.algorithms import connected_components
from shelfwork.llm.tasks import Columns, map_partitions
from shelfwork.operators.scratch import materialize

# Maximum number of edges a task contracts at once, about 16 MB.
LINKS_PER_TASK = 1_000_000


def label_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its component's minimum node as ``label``, omitting the minimum nodes themselves.

    Expects materialized ``(src, dst)`` edges. Each task contracts its edges to stars before distributed contraction.
    """
    star_edges = materialize(
        _contract_partitions(edges.select("src", "dst"), edges_per_task)
    )
    nodes = star_edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    return materialize(connected_components(nodes, star_edges).filter("node != label"))


def lowest_reachable(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component, given 0-based nodes and edges ``(left[i], right[i])``."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    return map_partitions(edges, contract, "src long, dst long")


def _contract_to_stars(edges: pa.Table) -> Columns:
    nodes, endpoints = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    labels = nodes[lowest_reachable(len(nodes), *np.split(endpoints, 2))]
    return nodes[nodes != labels], labels[nodes != labels]
