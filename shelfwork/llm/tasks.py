"""Run NumPy code in Spark tasks on Arrow batches of bounded size."""

import ctypes
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from itertools import groupby, pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.llm.words import run_bounds
from shelfwork.operators.scratch import scratch_path
from shelfwork.sources import filesystem

# Small enough that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Size of the Arrow batches sent to Python, unless the session overrides it. Spark's default is twenty times larger,
# and both the executor and its Python workers retain the buffers of their largest batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "3m"

Columns = Sequence[pa.Array | np.ndarray | list]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a ``key`` for joining results back to their rows, even if an id is null or shared by several texts."""
    return struct(
        col(id_column).alias("id"), xxhash64(text_bytes(text_column)).alias("content")
    ).alias("key")


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on current and future Python workers, and limit their Arrow batch size."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = scratch_path(spark, "library") + ".zip"
    filesystem.create_file(sc, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _prepared_contexts.add(sc)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Pass each partition's batches to ``function``, which yields lists of columns in ``schema`` order.

    Workers are reused by later stages, so each task releases its unused memory when it finishes.
    """
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in function(batches)
        )
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to batch slices with about ``slice_bytes`` of data in their ``text`` column."""
    return map_partitions(
        rows,
        lambda batches: map(function, slice_batches_by_bytes(batches, slice_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group as a single table. The caller must ensure that group sizes are bounded."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(function(group), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def stream_groups(
    rows: DataFrame,
    key: str,
    n_groups: int,
    order_by: Sequence[str],
    function: Callable[[int, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``function`` with each ``key`` value (an integer below ``n_groups``) and its batches sorted by ``order_by``.

    Groups are assigned to tasks round-robin and streamed, so no group has to fit in memory.
    """

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group_id, group in runs(batches, key):
            yield from function(group_id, group)

    n_tasks = min(
        n_groups, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_partitions(
        rows.repartitionById(n_tasks, key).sortWithinPartitions(key, *order_by),
        process,
        schema,
    )


def runs(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches by a sorted column, yielding (value, batches) pairs like ``itertools.groupby``."""
    parts = (
        part
        for batch in batches
        for part in _split_batch(batch, batch[column].to_numpy(zero_copy_only=False))
    )
    return groupby(parts, lambda part: part[column][0].as_py())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that every output batch except the last has at least ``min_bytes``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with less than ``slice_bytes`` in ``column``, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        yield from _split_batch(batch, (np.cumsum(sizes) - sizes) // slice_bytes)


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def release_memory() -> None:
    """Release to the OS the free pages that the Arrow and C library allocators would otherwise retain."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _split_batch(batch: pa.RecordBatch, labels: np.ndarray) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, end - start) for start, end in pairwise(run_bounds(labels))
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
