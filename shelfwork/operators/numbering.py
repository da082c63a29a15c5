"""Exact row numbers and running counts over groups of any size.

A window over a whole group runs in a single task. These operators split each group into ordered *blocks*
of at most one partition. Rows are counted within their block, and only one summary row per block goes
through a window to compute the block's offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, spark_partition_id

from shelfwork.operators.scratch import materialize

EVERY_ROW = "true"


def get_max_id(rows: DataFrame, column: str) -> int:
    """Return the largest id in ``column``, or 0 for an empty table, as the offset for new ids."""
    return rows.selectExpr(f"coalesce(max({column}), 0)").first()[0]


def assign_range_blocks(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort ``rows`` by ``order_by``, adding the partition id as ``block``."""
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return partitioned.withColumn("block", spark_partition_id())


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "place",
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, sorted by ``order_by``; ``size`` names a column for the group's row count."""
    numbered = running_counts(
        assign_range_blocks(rows, *group, *order_by), group, **{output_col: EVERY_ROW}
    )
    return numbered.selectExpr(
        *rows.columns, output_col, *([f"{output_col}_total AS {size}"] if size else [])
    )


def number_keys(
    rows: DataFrame, key: str, output_col: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Assign each distinct ``key`` a sequential id from 1, sorted by ``order_by`` and then by the key."""
    return materialize(
        number_rows(rows.select(key).distinct(), [], [*order_by, key], output_col)
    )


def running_counts(
    rows: DataFrame, group: Sequence[str], **conditions: str
) -> DataFrame:
    """Add a per-group running count of the rows matching each named SQL condition, including the current row.

    ``rows`` needs a ``block`` column that orders the blocks of a group, and each block must be in a single
    partition and already sorted. This holds for ``assign_range_blocks`` and for the splits of a file scan,
    which can therefore be counted without a shuffle. ``<name>_total`` is the count for the whole group.
    """
    local_counts = rows
    for name, condition in conditions.items():
        local_counts = _count_within_partition(local_counts, name, condition)
    # Partition boundaries can differ between evaluations, so both sides of the join must read one materialized copy.
    local_counts = materialize(local_counts)

    keys = [*group, "block"]
    join_condition = expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
    return local_counts.join(
        materialize(_block_offsets(local_counts, group, conditions)), join_condition
    ).selectExpr(
        *rows.columns,
        *(f"{name} + {name}_shift AS {name}" for name in conditions),
        *(f"{name}_total" for name in conditions),
    )


def running_totals(
    rows: DataFrame, block: Sequence[str], order_by: Sequence[str], **exprs: str
) -> DataFrame:
    """Add a table-wide running total of each named SQL expression, excluding the current row.

    Rows are sorted by the ``block`` columns and then by ``order_by``. Each block must fit in a single task.
    """

    def sum_preceding(sql: str, window: Window) -> Column:
        return expr(f"sum({sql})").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - expr(sql)

    totals = rows.groupBy(*block).agg(
        *(expr(f"sum({sql}) AS _{name}") for name, sql in exprs.items())
    )
    offsets = totals.withColumns(
        {
            f"_{name}": sum_preceding(f"_{name}", Window.orderBy(*block))
            for name in exprs
        }
    )
    block_window = Window.partitionBy(*block).orderBy(*order_by)
    return rows.join(offsets, list(block)).select(
        *rows.columns,
        *(
            (col(f"_{name}") + sum_preceding(sql, block_window)).alias(name)
            for name, sql in exprs.items()
        ),
    )


def _count_within_partition(
    rows: DataFrame, output_col: str, condition: str
) -> DataFrame:
    """Add a running count of matching rows in one pass, starting from an arbitrary offset in each partition.

    A marker row is inserted before every matching row. The difference between a row's index with and
    without the markers is the number of matches so far.
    """
    index = "monotonically_increasing_id()"
    if condition == EVERY_ROW:
        return rows.selectExpr("*", f"{index} AS {output_col}")
    return (
        rows.selectExpr(
            "*",
            f"explode(if({condition}, array(true, false), array(false))) AS _marker",
        )
        .selectExpr("*", f"{index} AS _marked_index")
        .filter("NOT _marker")
        .selectExpr(*rows.columns, f"_marked_index - {index} AS {output_col}")
    )


def _block_offsets(
    local_counts: DataFrame, group: Sequence[str], conditions: dict[str, str]
) -> DataFrame:
    """Compute the offsets that convert each block's local counts into running counts for the whole group."""
    keys = [*group, "block"]
    blocks = local_counts.groupBy(*keys).agg(
        *(expr(f"max({name}) AS {name}_last") for name in conditions),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
    )
    partition_by = f"PARTITION BY {', '.join(group)}" if group else ""
    return blocks.selectExpr(
        *(f"{key} AS _{key}" for key in keys),
        *(
            f"sum({name}) OVER ({partition_by} ORDER BY block) - {name}_last AS {name}_shift"
            for name in conditions
        ),
        *(f"sum({name}) OVER ({partition_by}) AS {name}_total" for name in conditions),
    )
