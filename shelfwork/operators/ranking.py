"""Top-k and deduplication operators that avoid shuffling a whole group to a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from shelfwork.operators.numbering import number_rows

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with their row number as ``place``."""
    if _exceeds_pushdown_limit(df, k):
        return _top_k_by_row_number(df, [], order_by, k)
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with their row number as ``place``."""
    if _exceeds_pushdown_limit(df, k):
        return _top_k_by_row_number(df, group, order_by, k)
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked.filter(f"place <= {k}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest values in the ``order_by`` columns."""
    return _one_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest values in the ``order_by`` columns."""
    return _one_per_key(df, keys, order_by, "max_by")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _exceeds_pushdown_limit(df: DataFrame, k: int) -> bool:
    """Return whether ``k`` is too large for Spark to push the limit down to the map tasks."""
    return k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _top_k_by_row_number(
    df: DataFrame, group: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    return (
        number_rows(df, group, order_by)
        .filter(f"place <= {k}")
        .withColumn("place", expr("int(place)"))
    )


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    deduped = df.groupBy(*keys).agg(
        expr(
            f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS picked"
        )
    )
    return deduped.select(
        [name if name in keys else f"picked.{name}" for name in df.columns]
    )
