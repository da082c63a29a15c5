"""Joins for skewed data, where a hot key such as a best seller or a shared account holds many of the rows.

Adaptive query execution splits a skewed partition only when both inputs are plain shuffles, which is
not the case if either is an aggregate. These joins salt the hot keys explicitly. None of them forces
the broadcast of an input table: that is left to Spark, which checks the size first.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from shelfwork.operators.scratch import materialize

# A key is hot if it would fill more than this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 0.5

# Any key beyond this limit holds under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000

# Salt buckets are hash-partitioned, so they must be small to distribute evenly.
SALT_BUCKETS_PER_PARTITION = 32

# A 32 MiB Bloom filter, which stays selective up to about 20 million keys.
KEY_BITSET_WORDS = 1 << 22

# This much Parquet is on the order of 100,000 rows, which a task can sort or aggregate without spilling.
STORED_BYTES_PER_TASK = 8 << 20

# Weight column giving the number of rows that each row represents, so hot keys can be detected from existing counts.
N_ROWS = "_n_rows"

Columns = str | Sequence[str]


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, or more if the source tables of ``rows`` are too large for it."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(tables.apply(index).stats().sizeInBytes()))
        for index in range(tables.size())
    )
    known_size = sum(size for size in sizes if size < conf.defaultSizeInBytes())
    return max(conf.numShufflePartitions(), ceil(known_size / STORED_BYTES_PER_TASK))


def hot_key_condition(rows: DataFrame, on: Columns) -> str | None:
    """Return a SQL predicate that is true for hot keys in ``rows`` and false otherwise, or None if no key is hot."""
    salt = _Salt(rows, on)
    return salt.is_hot if salt.columns else None


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Columns,
    how: str = "inner",
    *,
    by: Columns,
    keys_like: DataFrame | None = None,
    sized_tasks: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting the hot keys in ``rows``. Supports inner, left, semi and anti joins.

    The rows of a hot key are split into salt buckets by the hash of the ``by`` columns, and its
    lookup rows are replicated to each bucket. Detecting hot keys scans the key column of ``rows``,
    or of ``keys_like`` if a cheaper DataFrame has the same keys. Detection and salting are skipped
    when either side is small enough to broadcast.

    Spark coalesces partitions by compressed size, which can leave millions of rows in one task. With
    ``sized_tasks``, the join uses ``partition_count(rows)`` partitions instead.
    """
    keys_like = rows if keys_like is None else keys_like
    if is_broadcastable(lookup) or is_broadcastable(keys_like):
        return rows.join(lookup, _column_names(on), how)
    salt = _Salt(keys_like, on)
    join_keys = _column_names(on) + salt.columns
    salted = salt.deal(rows, by)
    replicated = salt.copy(lookup)
    if sized_tasks:
        n_tasks = partition_count(rows)
        salted = salted.repartition(n_tasks, *join_keys)
        replicated = replicated.repartition(n_tasks, *join_keys)
    return salted.join(replicated, join_keys, how).drop(*salt.columns)


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Columns,
    *,
    left_by: Columns,
    right_by: Columns,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Inner-join two DataFrames, salting the hot keys of each side as in ``spread_join``.

    Pass ``right_like`` to detect the hot keys of ``right`` from a cheaper DataFrame with its keys or their ``N_ROWS``.
    """
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, _column_names(on))
    right_like = right if right_like is None else right_like
    left_salt = _Salt(left, on, "_left_salt")
    right_salt = _Salt(right_like, on, "_right_salt")
    salt_cols = left_salt.columns + right_salt.columns
    left = right_salt.copy(left_salt.deal(left, left_by))
    right = left_salt.copy(right_salt.deal(right, right_by))
    return left.join(right, _column_names(on) + salt_cols).drop(*salt_cols)


def repartition_with_salt(
    rows: DataFrame, on: Columns, *, by: Columns, keys_like: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Repartition ``rows`` by key, salting hot keys with ``by``, and return the result and its partitioning columns.

    Aggregations and windows whose keys include these columns need no further shuffle. Adjacent rows of a key
    stay adjacent, so their repeated values compress far better than in a shuffle by a finer key.
    """
    if is_broadcastable(keys_like) and N_ROWS not in keys_like.columns:
        return rows.repartition(*_column_names(on)), _column_names(on)
    salt = _Salt(keys_like, on)
    partition_cols = _column_names(on) + salt.columns
    return (
        salt.deal(rows, by).repartition(partition_count(rows), *partition_cols),
        partition_cols,
    )


@contextmanager
def repeated_join(
    rows: DataFrame, on: Columns, *, by: Columns
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins ``rows`` to a lookup table, for iterative jobs.

    ``rows`` is salted as in ``spread_join``, then shuffled and cached once, so that each join shuffles
    only the lookup. Materialize the results before exiting the context.
    """
    if is_broadcastable(rows):
        yield lambda lookup: rows.join(lookup, _column_names(on))
        return
    salt = _Salt(rows, on)
    join_keys = _column_names(on) + salt.columns
    cached = (
        salt.deal(rows, by)
        .repartition(salt.partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        cached.count()
        yield lambda lookup: cached.join(salt.copy(lookup), join_keys).drop(
            *salt.columns
        )
    finally:
        cached.unpersist()


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``table`` to a superset of the rows matching ``keys``, ahead of a join with them.

    Spark cannot broadcast the preserved side of an outer or anti join, so looking up a batch would shuffle
    the whole table. Prefiltering avoids that. It uses the keys themselves if they are small enough to
    broadcast, and otherwise a Bloom filter of at most ``KEY_BITSET_WORDS`` rows.
    """
    if is_broadcastable(keys):
        return table.join(keys, keys.columns, "left_semi").select(table.columns)
    return table.join(*_build_key_filter(table, keys), "left_semi")


def sparse_join(
    table: DataFrame,
    batch: DataFrame,
    on: Columns,
    how: str,
    *,
    by: Columns | None = None,
) -> DataFrame:
    """Left- or anti-join ``table`` to ``batch`` when most rows of ``table`` have no match.

    Rows rejected by the Bloom filter (see ``prefilter_by_keys``) bypass the join and its shuffle. Pass ``by``,
    as for ``spread_join``, if ``table`` can have hot keys.
    """
    if is_broadcastable(batch):
        return table.join(batch, _column_names(on), how)
    key_filter = _build_key_filter(table, batch.select(_column_names(on)))
    candidates = table.join(*key_filter, "left_semi")
    unmatched = table.join(*key_filter, "left_anti")
    joined = (
        candidates.join(batch, _column_names(on), how)
        if by is None
        else spread_join(candidates, batch, on, how, by=by)
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def anti_join(rows: DataFrame, table: DataFrame, key: Columns) -> DataFrame:
    """Return the ``rows`` whose key is not in ``table``, which may be much larger and contain duplicate keys."""
    existing_keys = table.select(_column_names(key))
    if not is_broadcastable(existing_keys):
        rows = materialize(rows)
        existing_keys = prefilter_by_keys(
            existing_keys, rows.select(_column_names(key))
        ).distinct()
    return rows.join(existing_keys, _column_names(key), "left_anti").select(
        rows.columns
    )


def _build_key_filter(table: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of ``keys`` and the join condition that selects possible matches in ``table``."""
    typed_keys = ", ".join(
        f"cast({key} AS {dtype})" for key, dtype in table.select(keys.columns).dtypes
    )
    word_index = f"pmod(xxhash64({typed_keys}), {KEY_BITSET_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(xxhash64({typed_keys}) >> {shift} & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return broadcast(bloom_filter), expr(
        f"_word = {word_index} AND ({bitmask}) & ~_bits = 0"
    )


class _Salt:
    """A salt column that splits hot keys across shuffle partitions. No column is added if no key is hot."""

    def __init__(self, rows: DataFrame, on: Columns, name: str = "_salt"):
        self.partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        typed_keys = ", ".join(
            f"try_cast({key} AS {dtype})"
            for key, dtype in rows.select(_column_names(on)).dtypes
        )
        key_hash = f"xxhash64({typed_keys})"
        bucket_counts = {
            f"{value}L": ceil(share * self.partitions * SALT_BUCKETS_PER_PARTITION)
            for value, share in _top_value_shares(rows, key_hash).items()
            if share * self.partitions > HOT_PARTITION_SHARE
        }
        map_entries = ", ".join(
            f"{value}, {count}" for value, count in bucket_counts.items()
        )
        self.is_hot = f"({key_hash} IN ({', '.join(bucket_counts)}))"
        self._n_pieces = f"if({self.is_hot}, map({map_entries})[{key_hash}], 1)"
        self.columns = [name] if bucket_counts else []

    def deal(self, rows: DataFrame, by: Columns) -> DataFrame:
        """Assign each row one of its key's salt values by hashing the ``by`` columns."""
        salt = f"int(pmod(xxhash64({', '.join(_column_names(by))}), {self._n_pieces}))"
        return rows.selectExpr("*", *(f"{salt} AS {name}" for name in self.columns))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = f"explode(sequence(0, {self._n_pieces} - 1))"
        return rows.selectExpr("*", *(f"{salts} AS {name}" for name in self.columns))


@lru_cache(maxsize=16)
def _top_value_shares(rows: DataFrame, expression: str) -> dict[int, float]:
    """Return the most frequent values and their share of rows, using ``N_ROWS`` if present or a fixed-size sketch."""
    if N_ROWS in rows.columns:
        sums = (
            rows.filter(f"{N_ROWS} > 0")
            .rollup(expr(expression))
            .agg(F.sum(N_ROWS).alias(N_ROWS))
        )
        counts = dict(sums.orderBy(desc(N_ROWS)).take(MAX_HOT_KEYS + 1))
        total = counts.pop(None, 0)
        return {value: count / total for value, count in counts.items()}
    total, top_counts = rows.selectExpr(
        "count(*)", f"approx_top_k({expression}, {MAX_HOT_KEYS})"
    ).first()
    return {value: count / total for value, count in top_counts}


def _column_names(columns: Columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
