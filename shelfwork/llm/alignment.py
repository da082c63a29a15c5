"""Align the tokens of two tokenizers over the same texts, for cross-tokenizer distillation.

Two tokens are *linked* if their byte spans overlap. Token boundaries shared by both tokenizers split a text into
*groups*. An alignment is stored as both id lists plus one step per link (see ``lockstep``), from which links and
groups are derived. Counting a corpus's links by id pair gives a translation table between the vocabularies.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, monotonically_increasing_id, struct

from shelfwork.llm.encoders import ID_TYPE, read_tokenizer
from shelfwork.llm.lockstep import (
    CUT,
    NEXT_A,
    NEXT_B,
    linked_token_positions,
    merge_token_boundaries,
)
from shelfwork.llm.spellers import ByteLevelEncoder, SentencePieceEncoder
from shelfwork.llm.tallies import collect_most_frequent, preaggregate_counts
from shelfwork.llm.tasks import (
    Columns,
    lists,
    map_partitions,
    text_bytes,
    slice_batches_by_bytes,
)
from shelfwork.llm.words import (
    to_bytes_list,
    to_binary_array,
    flatten_binary_array,
    offsets,
)
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Maximum number of id pairs whose counts are broadcast (17 MB). The remaining counts are looked up with a join.
FREQUENT_PAIRS = 1 << 20

_PACKED_COLUMNS = ("a_ids", "b_ids", "steps")

# Separators after an id in the ``groups`` string: next id on the same side, other side, next group, end of text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Prefix each text in ``docs`` (doc_id, text) with a space, encode it with two tokenizers and align the tokens.

    ``a_path`` is a byte-level tokenizer's JSON file and ``b_path`` a SentencePiece model; both default to files in
    ``TOKENIZER_DIR``. Special-token strings are treated as plain text. Returns ``doc_id``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``a_ids`` and ``b_ids`` as little-endian 32-bit integers, ``steps`` with one byte per
    link, and ``groups`` formatted like "a1,a2|b1;a3|b2,b3".

    A text has no tokens if it is null or empty, or if its bytes do not round-trip through both tokenizers. Rows are
    aligned independently, so null ids and duplicate rows pass through, and empty input gives empty output. Texts are
    never truncated, and other columns are ignored regardless of their names.
    """
    tokenizer_files = read_tokenizer(a_path, BYTE_LEVEL_TOKENIZER), read_tokenizer(
        b_path, PIECE_TOKENIZER
    )
    broadcast_files = docs.sparkSession.sparkContext.broadcast(tokenizer_files)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoders = None
        for batch in slice_batches_by_bytes(batches):
            encoders = encoders or (
                ByteLevelEncoder(broadcast_files.value[0]),
                SentencePieceEncoder(broadcast_files.value[1]),
            )
            yield batch["doc_id"], *_align_batch(
                [text and b" " + text for text in to_bytes_list(batch["text"])],
                *encoders,
            )

    texts = docs.select("doc_id", text_bytes())
    schema = "n_a long, n_b long, n_groups long, n_links long, a_ids binary, b_ids binary, steps binary, groups string"
    return map_partitions(
        texts, align_partition, f"doc_id {texts.dtypes[0][1]}, {schema}"
    )


def explode_links(alignments: DataFrame) -> DataFrame:
    """Return one row per ``align_tokens`` link: ``doc_id``, ``group``, and each token's 0-based position and id."""

    def unpack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches, column="steps"):
            steps, bounds = flatten_binary_array(batch["steps"])
            row_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
            batch_positions = (
                offsets(steps == CUT)[:-1],
                linked_token_positions(steps, NEXT_A),
                linked_token_positions(steps, NEXT_B),
            )
            doc_positions = (
                positions - positions[bounds[row_indices]]
                for positions in batch_positions
            )
            yield batch["doc_id"].take(row_indices), *doc_positions, *np.divmod(
                _pack_id_pairs(batch), 1 << 32
            )

    packed = alignments.select("doc_id", *_PACKED_COLUMNS)
    schema = f"doc_id {packed.dtypes[0][1]}, group long, a_position long, b_position long, a_id long, b_id long"
    return map_partitions(packed, unpack_links, schema)


def count_links(alignments: DataFrame) -> DataFrame:
    """Return the link ``count`` per ``(a_id, b_id)``, with ``is_best`` marking the highest count for each B id."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return pc.value_counts(pa.array(_pack_id_pairs(batch))).flatten()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return preaggregate_counts(
            map(count_batch, slice_batches_by_bytes(batches, column="steps"))
        )

    partial_counts = map_partitions(
        alignments.select(*_PACKED_COLUMNS), count_partition, "pair long, count long"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    counts = materialize(
        counts.selectExpr("pair >> 32 AS a_id", f"pair % {1 << 32} AS b_id", "count")
    )
    max_counts = materialize(
        counts.groupBy("b_id").agg(F.max("count").alias("highest"))
    )
    counts_with_max = spread_join(counts, max_counts, "b_id", by="a_id")
    return materialize(
        counts_with_max.selectExpr(
            "a_id", "b_id", "count", "count = highest AS is_best"
        ),
        replacing=counts,
    )


def link_support(
    alignments: DataFrame, counts: DataFrame, n_frequent: int = FREQUENT_PAIRS
) -> DataFrame:
    """Replace each alignment's ids and steps with support metrics based on the ``counts`` from ``count_links``.

    ``n_best`` is the number of its links marked ``is_best``, including ties, and ``count_sum`` is the sum of the counts
    of all its links. Pairs missing from ``counts`` contribute zero. All other columns pass through.
    """
    counts = counts.selectExpr("shiftleft(a_id, 32) + b_id AS pair", "count", "is_best")
    top_pairs = collect_most_frequent(counts, n_frequent).sort_by("pair")
    broadcast_counts = alignments.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in top_pairs.columns]
    )
    passthrough_columns = [
        name for name in alignments.columns if name not in _PACKED_COLUMNS
    ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequent_pairs, frequent_counts, is_best = (
            np.append(column, 0) for column in broadcast_counts.value
        )
        frequent_pairs[-1] = np.iinfo(np.int64).max
        for batch in slice_batches_by_bytes(batches, column="steps"):
            encoded, bounds = (
                pa.array(_pack_id_pairs(batch)).dictionary_encode(),
                flatten_binary_array(batch["steps"])[1],
            )
            pairs, pair_indices = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy(),
            )
            lookup_indices = np.searchsorted(frequent_pairs, pairs)
            lookup_indices[frequent_pairs[lookup_indices] != pairs] = -1
            totals = (
                np.diff(offsets(values[lookup_indices][pair_indices])[bounds])
                for values in (is_best, frequent_counts)
            )
            rare_indices = np.flatnonzero((lookup_indices < 0)[pair_indices])
            yield batch["others"], *totals, lists(
                np.searchsorted(rare_indices, bounds), pairs[pair_indices[rare_indices]]
            )

    packed = alignments.select(
        struct(*passthrough_columns).alias("others"), *_PACKED_COLUMNS
    )
    schema = f"others {packed.dtypes[0][1]}, n_best long, total long, rare array<long>"
    partial_support = materialize(
        map_partitions(packed, score_partition, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_support = (
        partial_support.select("row", explode("rare").alias("pair"))
        .join(counts, "pair")
        .groupBy("row")
        .agg(
            count_if("is_best").alias("n_rare_best"), F.sum("count").alias("rare_total")
        )
    )
    return partial_support.join(rare_support, "row", "left").selectExpr(
        "others.*",
        "n_best + coalesce(n_rare_best, 0) AS n_best",
        "total + coalesce(rare_total, 0) AS count_sum",
    )


def _align_batch(
    texts: list[bytes], a_encoder: ByteLevelEncoder, b_encoder: SentencePieceEncoder
) -> Columns:
    """Compute all ``align_tokens`` output columns except ``doc_id`` for a batch of texts."""
    (a_ids, a_bounds, a_offsets, a_decoded), (b_ids, b_bounds, b_offsets, b_decoded) = (
        _tokenize_with_offsets(texts, a_encoder),
        _tokenize_with_offsets(texts, b_encoder),
    )
    if not texts == a_decoded == b_decoded:
        round_trip_texts = [
            text if text == a_text == b_text else b""
            for text, a_text, b_text in zip(texts, a_decoded, b_decoded)
        ]
        return _align_batch(round_trip_texts, a_encoder, b_encoder)
    steps = merge_token_boundaries(a_offsets, b_offsets, a_bounds)
    cut_indices = np.flatnonzero(steps == CUT)
    a_ends = linked_token_positions(steps, NEXT_A)[cut_indices] + 1
    b_ends = linked_token_positions(steps, NEXT_B)[cut_indices] + 1
    group_bounds = np.searchsorted(a_ends, a_bounds, "right")
    link_bounds = np.append(0, cut_indices + 1)[group_bounds]
    return (
        *map(np.diff, (a_bounds, b_bounds, group_bounds, link_bounds)),
        to_binary_array(a_ids, ID_TYPE.itemsize * a_bounds),
        to_binary_array(b_ids, ID_TYPE.itemsize * b_bounds),
        to_binary_array(steps, link_bounds),
        _format_groups(
            a_ids,
            b_ids,
            a_ends,
            b_ends,
            a_bounds + b_bounds,
            max(len(a_encoder.spellings), len(b_encoder.spellings)),
        ),
    )


def _tokenize_with_offsets(
    texts: list[bytes], encoder: ByteLevelEncoder | SentencePieceEncoder
) -> tuple:
    """Return the flat token ids, each text's bounds within them, the token byte offsets and the decoded texts."""
    ids, bounds = encoder.encode(texts)
    data, byte_offsets = flatten_binary_array(encoder.spellings.take(ids))
    return (
        ids,
        bounds,
        byte_offsets,
        [data[start:end].tobytes() for start, end in pairwise(byte_offsets[bounds])],
    )


def _format_groups(
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    bounds: np.ndarray,
    n_ids: int,
) -> pa.Array:
    """Format each text's groups as a string.

    ``a_ends`` and ``b_ends`` are the groups' exclusive end positions. ``bounds`` delimits texts in the combined ids.
    """
    sizes = np.diff(np.column_stack([a_ends, b_ends]), axis=0, prepend=0).ravel()
    is_a_token = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    last_indices = np.cumsum(sizes) - 1
    ids = np.empty(len(is_a_token), np.int32)
    separators = np.zeros(len(is_a_token), np.int32)
    ids[np.flatnonzero(is_a_token)], ids[np.flatnonzero(~is_a_token)] = a_ids, b_ids
    for separator, positions in (
        ("|", last_indices[::2]),
        (";", last_indices[1::2]),
        ("", bounds[bounds > 0] - 1),
    ):
        separators[positions] = _SEPARATORS.index(separator)
    data, byte_offsets = flatten_binary_array(
        _build_id_strings(n_ids).take(ids * len(_SEPARATORS) + separators)
    )
    return to_binary_array(data, byte_offsets[bounds])


@cache
def _build_id_strings(n_ids: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(n_ids)
            for separator in _SEPARATORS
        ],
        pa.large_binary(),
    )


def _pack_id_pairs(batch: pa.RecordBatch) -> np.ndarray:
    """Pack the two ids of each link in a batch of alignments into an int64, with the A id in the high 32 bits."""
    a_ids, b_ids, steps = (
        flatten_binary_array(batch[name])[0] for name in _PACKED_COLUMNS
    )
    a_link_ids = a_ids.view(ID_TYPE)[linked_token_positions(steps, NEXT_A)]
    b_link_ids = b_ids.view(ID_TYPE)[linked_token_positions(steps, NEXT_B)]
    return a_link_ids.astype(np.int64) << 32 | b_link_ids
