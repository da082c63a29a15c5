"""Traverse parent-child hierarchies of any depth using pointer jumping.

Each iteration advances every row's pointer to its target's pointer, so the number of iterations is
logarithmic in the depth. Spark's recursive queries take one iteration per level and stop at fixed limits.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from shelfwork.operators.joins import is_broadcastable, spread_join
from shelfwork.operators.scratch import materialize_and_measure

# A broadcast join is cheaper than another iteration, so small tables take several jumps per iteration.
JUMPS_PER_SMALL_PASS = 3


def build_ancestor_paths(category: DataFrame) -> DataFrame:
    """Return each category's ``path``: its own id followed by its ancestors' ids, nearest first.

    Traversal stops at a null or unknown parent (``rooted`` is true) or on detecting a cycle (``rooted`` is false).
    """
    initial = category.selectExpr(
        "category_id AS node",
        "parent_id AS next",
        "array(category_id) AS path",
        "true AS rooted",
    )
    closes_cycle = "coalesce(array_contains(concat(path, up.path), up.next), false)"
    paths = _run_pointer_jumping(
        initial,
        {
            "next": f"if({closes_cycle}, NULL, up.next)",
            "path": "coalesce(array_union(path, up.path), path)",
            "rooted": f"rooted AND coalesce(up.rooted, true) AND NOT {closes_cycle}",
        },
    )
    return paths.selectExpr("node AS category_id", "path", "rooted")


def with_ancestor_path(df: DataFrame, category: DataFrame, by: str) -> DataFrame:
    """Add the category's ancestor ``path`` to each row, dropping rows with an unknown ``category_id``.

    ``by`` is the column used for salting and should vary within a category.
    """
    return spread_join(
        df, build_ancestor_paths(category).drop("rooted"), "category_id", by=by
    )


def expand_to_ancestors(summaries: DataFrame, category: DataFrame) -> DataFrame:
    """Emit each known category's summary rows under its own id and each ancestor's. Expects few rows per category."""
    value_cols = [name for name in summaries.columns if name != "category_id"]
    return summaries.join(build_ancestor_paths(category), "category_id").selectExpr(
        "explode(path) AS category_id", *value_cols
    )


def find_roots(pointers: DataFrame) -> DataFrame:
    """Return each node's ``root`` and the distance ``n_steps`` to it, given acyclic ``(node, next)`` rows.

    A root is a node whose ``next`` is null or that has no row.
    """
    initial = pointers.selectExpr(
        "node",
        "next",
        "coalesce(next, node) AS root",
        "int(next IS NOT NULL) AS n_steps",
    )
    updates = {
        "next": "up.next",
        "root": "coalesce(up.root, root)",
        "n_steps": "n_steps + coalesce(up.n_steps, 0)",
    }
    return _run_pointer_jumping(initial, updates).drop("next")


def _run_pointer_jumping(state: DataFrame, updates: Mapping[str, str]) -> DataFrame:
    """Apply the SQL ``updates`` until every ``next`` is null; ``up`` refers to the row that ``next`` points to."""
    unfinished = True
    while unfinished:
        targets = state.select(expr("node AS next"), struct(*updates).alias("up"))
        next_state = state
        for _ in range(JUMPS_PER_SMALL_PASS if is_broadcastable(targets) else 1):
            next_state = spread_join(
                next_state, targets, "next", "left", by="node"
            ).selectExpr("node", *(f"{sql} AS {name}" for name, sql in updates.items()))
        state, unfinished = materialize_and_measure(
            next_state, "count(next)", replacing=state
        )
    return state
