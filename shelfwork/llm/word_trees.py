"""Huffman trees that decompose a choice among any number of words into a few ``BRANCHING_FACTOR``-way decisions."""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np

BRANCHING_FACTOR = 64


@dataclass(frozen=True)
class Forest:
    """Array-backed Huffman trees. Each internal node has ``BRANCHING_FACTOR`` child *slots*, indexed globally.

    ``priors`` has one row per internal node, giving each slot's fraction of that node's weight. ``parents`` holds the
    slot each internal node occupies in its parent, or -1 for a root, and ``leaves`` holds the slot of each word.
    """

    priors: np.ndarray
    parents: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, weights_by_tree: list[np.ndarray]) -> "Forest":
        """Build one tree per array of positive weights. Leaves and internal nodes are numbered in tree order."""
        priors, parents, leaves, n_slots = [], [], [], 0
        for leaf_weights in weights_by_tree:
            tree_priors, slots = _build_huffman_tree(leaf_weights)
            priors.append(tree_priors)
            leaves.append(n_slots + slots[: len(leaf_weights)])
            parents.append(np.append(n_slots + slots[len(leaf_weights) : -1], -1))
            n_slots += tree_priors.size
        return cls(*map(np.concatenate, (priors, parents, leaves)))

    def choices(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every slot on the path to each of ``words``, as parallel arrays of word positions and slots.

        Root-level slots come first, in input order.
        """
        top_slots = self.leaves.take(words)
        positions = [np.arange(len(words))]
        slots = [top_slots]
        pending = np.flatnonzero(self.parents.take(top_slots // BRANCHING_FACTOR) >= 0)
        while len(pending):
            positions.append(pending)
            slots.append(top_slots.take(pending))
            top_slots[pending] = parent_slots = self.parents.take(
                slots[-1] // BRANCHING_FACTOR
            )
            pending = pending.compress(
                self.parents.take(parent_slots // BRANCHING_FACTOR) >= 0
            )
        return np.concatenate(positions), np.concatenate(slots)

    def draw(self, nodes: np.ndarray, uniform_samples: np.ndarray) -> np.ndarray:
        """Sample a child slot for each node by inverting the CDF of its priors at ``uniform_samples`` in [0, 1]."""
        return self._ends.searchsorted(
            nodes + np.minimum(uniform_samples, 1 - 1e-7), "right"
        )

    @cached_property
    def _ends(self) -> np.ndarray:
        cdf = np.cumsum(self.priors, axis=1, dtype=np.float64)
        return (cdf / cdf[:, -1:] + np.arange(len(cdf))[:, None]).ravel()


def _build_huffman_tree(leaf_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree and return its priors and the slot of each node: leaves first, then internal nodes, root last."""
    n_leaves = len(leaf_weights)
    n_internal = max(ceil((len(leaf_weights) - 1) / (BRANCHING_FACTOR - 1)), 1)
    weights = np.append(leaf_weights, np.zeros(n_internal))
    slots = np.zeros(n_leaves + n_internal, np.int32)
    priors = np.zeros((n_internal, BRANCHING_FACTOR), np.float32)
    # Internal nodes are created in weight order, so the lowest weights are always at the front of the two queues.
    leaf_queue = np.argsort(leaf_weights, kind="stable")
    next_internal = n_leaves
    for node in range(n_internal):
        n_children = (
            BRANCHING_FACTOR
            if node
            else n_leaves - (n_internal - 1) * (BRANCHING_FACTOR - 1)
        )
        candidates = np.append(
            leaf_queue[:n_children],
            np.arange(next_internal, min(next_internal + n_children, n_leaves + node)),
        )
        children = candidates[
            np.argsort(weights[candidates], kind="stable")[:n_children]
        ]
        n_leaf_children = np.count_nonzero(children < n_leaves)
        leaf_queue = leaf_queue[n_leaf_children:]
        next_internal = next_internal + n_children - n_leaf_children
        weights[n_leaves + node] = weights[children].sum()
        priors[node, :n_children] = weights[children] / weights[n_leaves + node]
        slots[children] = node * BRANCHING_FACTOR + np.arange(n_children)
    return priors, slots
