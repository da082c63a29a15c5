"""Pack document chunks into as few training sequences as possible.

Spark builds a histogram of chunk lengths, ``patterns`` turns it into layouts, and each chunk's position is then derived
from its rank among chunks of the same length. No task ever holds more than its own partition of the chunks.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    monotonically_increasing_id,
    when,
)

from shelfwork.llm.patterns import PATTERN_DEPTH, Layout, plan_layouts
from shelfwork.llm.tokens import tokenize_into_chunks
from shelfwork.operators.numbering import number_rows
from shelfwork.operators.scratch import materialize

CAPACITY = 2048

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "first_sequence",
    "repeats",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Return the rows of ``tokenize_into_chunks`` with ``ids_crc32``, a zero-based ``sequence_id`` and an ``offset``.

    If ``with_ids`` is false, only the packing plan is returned, and token IDs are neither stored nor shuffled.

    A null or empty text takes one token. Every row is packed, including duplicates and rows with a null ``doc_id``.
    Chunks of equal length are placed in ``doc_id`` order. Only texts longer than ``capacity`` are split. Empty input
    produces empty output, and other columns are ignored regardless of name.
    """
    chunks = tokenize_into_chunks(docs, capacity, tokenizer_path).withColumn(
        "ids_crc32", crc32("ids")
    )
    order_by = ["doc_id", "piece", "ids_crc32"]
    if not with_ids:
        return pack_pieces(chunks.drop("ids"), order_by, capacity)
    # Plan on the narrow columns only. Token IDs stay on the streamed side of the join and are never sorted or buffered.
    materialized = materialize(chunks.withColumn("row", monotonically_increasing_id()))
    plan = pack_pieces(materialized.drop("ids"), order_by, capacity)
    return (
        plan.hint("shuffle_hash")
        .join(materialized.select("row", "ids"), "row")
        .drop("row")
    )


def pack_pieces(
    chunks: DataFrame,
    order_by: list[str],
    capacity: int = CAPACITY,
    depth: int = PATTERN_DEPTH,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``; ``order_by`` breaks ties."""
    chunks = materialize(chunks)
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        histogram[length] = count
    runs = chunks.sparkSession.createDataFrame(
        _build_assignment_runs(plan_layouts(histogram, depth))
    )
    return (
        number_rows(chunks, ["length"], order_by)
        .join(broadcast(runs), "length")
        .withColumn("place", expr("place - 1 - first_rank"))
        .filter("place >= 0 AND place < n_pieces")
        .selectExpr(
            *chunks.columns,
            "first_sequence + place DIV repeats AS sequence_id",
            "first_offset + place % repeats * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with its ``ids``, ``doc_ids`` and ``lengths``.

    Null IDs are preserved in ``doc_ids``, and a duplicate document appears once for each time it was packed. Group size
    is bounded by the capacity. Empty input produces empty output, and other columns are ignored regardless of name.
    """
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _build_assignment_runs(layouts: list[Layout]) -> pa.Table:
    """Build a lookup table from each length's rank ranges to sequences. Its row count is bounded by the capacity."""
    rows, n_assigned, n_sequences = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, repeats in layout.runs:
            rows.append(
                (
                    length,
                    n_assigned[length],
                    layout.count * repeats,
                    n_sequences,
                    repeats,
                    offset,
                )
            )
            n_assigned[length] += layout.count * repeats
            offset += length * repeats
        n_sequences += layout.count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_RUN_COLUMNS)).T),
        names=_RUN_COLUMNS,
    )
