"""Apply streaming micro-batches to a store's tables with exactly-once semantics."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwork.operators.joins import prefilter_by_keys
from shelfwork.operators.scratch import materialize_and_measure, scratch_scope
from shelfwork.sources.store import Store, change_log_name

# Number of parts compacted at a time. Keeps a table's part count low in long-running streams.
MERGE_FACTOR = 8

# Data-skipping column for tables looked up by review id. A batch touching more than MAX_LISTED_RANGES scans all ranges.
ID_RANGE_EXPR = "review_id DIV 65536 AS id_range"
MAX_LISTED_RANGES = 10_000

# A lookup table: either a fixed snapshot or a function that loads the latest version.
LookupSource = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a stream. Each batch writes only its changes to the table named by ``log``.

    ``fold`` is an optional merge-on-read SQL query over ``{rows}``, which the store applies whenever ``name`` is
    read. It must preserve the columns and give the same result when some input rows are already merged.
    """

    name: str
    schema: str
    fold: str | None = None

    @property
    def log(self) -> str:
        return change_log_name(self.name) if self.fold else self.name

    def folded(self, rows: DataFrame) -> DataFrame:
        return rows.sparkSession.sql(self.fold, rows=rows) if self.fold else rows

    def read(
        self, store: Store, keys: DataFrame | None = None, predicate: str = "true"
    ) -> DataFrame:
        """Return the table's current rows, optionally prefiltered by ``keys`` or a ``predicate`` on key columns.

        The result contains every matching row but may also contain others.
        """
        rows = store.get(self.log, self.schema).filter(predicate)
        return self.folded(rows if keys is None else prefilter_by_keys(rows, keys))


def resolve_lookup(table: LookupSource) -> DataFrame:
    """Return the version of ``table`` to use for the current batch."""
    return table if isinstance(table, DataFrame) else table()


def cluster_by_id_range(rows: DataFrame) -> DataFrame:
    """Cluster rows by review id so that each file and page holds few distinct values of ``ID_RANGE_EXPR``."""
    return rows.repartitionByRange("review_id").sortWithinPartitions("review_id")


def build_id_range_filter(batch: DataFrame) -> str:
    """Build a predicate that skips id ranges absent from ``batch`` in tables written with ``cluster_by_id_range``."""
    id_ranges = (
        batch.selectExpr(ID_RANGE_EXPR).dropna().distinct().take(MAX_LISTED_RANGES + 1)
    )
    if len(id_ranges) > MAX_LISTED_RANGES:
        return "true"
    return (
        f"id_range IN ({', '.join(str(row.id_range) for row in id_ranges)})"
        if id_ranges
        else "false"
    )


def start_incremental_stream(
    events: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, Store], Store],
    append_tables: Sequence[LiveTable] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that passes each batch to ``process_batch`` and commits the staged changes in ``folder``.

    The batch id is part of the commit, so a batch that Spark replays after a restart is not applied twice.
    ``append_tables`` lists the tables that ``process_batch`` appends to. ``every`` is a trigger interval such as
    ``"1 minute"``; without it, the stream processes the available data and stops. Each batch is materialized
    first, so ``process_batch`` can reuse it.
    """
    spark = events.sparkSession
    store = Store.open(spark, folder)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal store
        if batch_id <= store.notes.get("batch_id", -1):
            # Consume the replayed batch anyway so that Spark updates its state store.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            batch, n_rows = materialize_and_measure(batch, "count(*)")
            if not n_rows:
                return
            n_updates = store.notes.get("n_updates", 0) + 1
            staged = _compact_tables(
                process_batch(batch, store), append_tables, n_updates
            )
            store = (
                _register_merge_views(staged, append_tables)
                .noting(batch_id=batch_id, n_updates=n_updates)
                .commit()
            )

    writer = events.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = writer.option("checkpointLocation", f"{folder}/_checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def initialize_tables(folder: str, tables: Mapping[LiveTable, DataFrame]) -> Store:
    """Commit a job's initial tables, unless the store in ``folder`` is already initialized."""
    store = Store.open(next(iter(tables.values())).sparkSession, folder)
    if store.version:
        return store
    return _register_merge_views(
        store.stage({table.log: rows for table, rows in tables.items()}), tables
    ).commit()


def _register_merge_views(store: Store, tables: Iterable[LiveTable]) -> Store:
    return store.folding(**{table.name: table.fold for table in tables if table.fold})


def _compact_tables(store: Store, tables: Sequence[LiveTable], n_updates: int) -> Store:
    """Run tiered compaction with ``MERGE_FACTOR`` parts per tier, so that a row is rewritten only once per tier."""
    n_parts = 1
    while n_updates % MERGE_FACTOR == 0:
        n_updates //= MERGE_FACTOR
        n_parts += MERGE_FACTOR - 1
    if n_parts > 1:
        for table in tables:
            store = store.merge_parts(table.log, n_parts, partial(_compact_rows, table))
    return store


def _compact_rows(table: LiveTable, rows: DataFrame) -> DataFrame:
    return (
        cluster_by_id_range(table.folded(rows))
        if "id_range" in rows.columns
        else table.folded(rows)
    )
