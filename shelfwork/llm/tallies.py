"""Count values of unbounded cardinality and find the most frequent ones."""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2

from shelfwork.llm.tasks import Columns

# A task merges its buffered counts at this many rows, and flushes them if at least half as many distinct values remain.
COUNTS_PER_TASK = 1_000_000


def preaggregate_counts(partial_counts: Iterable[Columns]) -> Iterator[Columns]:
    """Partially aggregate (value, count) columns by value, using a buffer of bounded size."""
    buffer = []
    for columns in partial_counts:
        buffer.append(pa.table(list(columns), ["value", "count"]))
        if sum(map(len, buffer)) >= COUNTS_PER_TASK:
            buffer = [_merge_counts(buffer)]
            if 2 * len(buffer[0]) >= COUNTS_PER_TASK:
                yield from (batch.columns for batch in buffer.pop().to_batches())
    if buffer:
        yield from (batch.columns for batch in _merge_counts(buffer).to_batches())


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows with the highest ``count``, in whole log-scale buckets (eight per doubling).

    This avoids a top-k, which would send that many rows from every task.
    """
    bucket = floor(8 * log2("count"))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        key
        for (key, _), total in zip(histogram, accumulate(n for _, n in histogram))
        if total <= limit
    ]
    return counts.filter(bucket.isin(top_buckets)).toArrow()


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(tables)
        .group_by("value", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.select(["value", "count_sum"]).rename_columns(["value", "count"])
