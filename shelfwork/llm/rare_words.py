"""Predict rare words within their class, the part of the language model that grows with the vocabulary.

Each class has a tree over its words plus one unknown word, and each tree node has an output embedding. These are stored
in a table that is never collected or broadcast. Instead, each occurrence of a rare word is shuffled to its class's
shard along with the preceding context symbols, and is used for training or scoring there.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shelfwork.llm.log_bilinear import LogBilinear, Predictor
from shelfwork.llm.tasks import (
    Columns,
    coalesce_batches,
    map_partitions,
    runs,
    stream_groups,
    slice_batches_by_bytes,
)
from shelfwork.llm.vocabulary import (
    CLASSES_SCHEMA,
    CONTEXT_TOKENS,
    MAX_GROWTH,
    MIN_SHARDS,
    SHARD_LOAD,
    SymbolTable,
    Vocabulary,
)
from shelfwork.llm.word_trees import Forest
from shelfwork.llm.words import (
    to_binary_array,
    flatten_binary_array,
    mix64,
    offsets,
    run_bounds,
    segment_sums,
)
from shelfwork.operators.ranking import union_all

# Absolute discount: before training, this much of each rare word's count is moved to its class's unknown word.
DISCOUNT = 0.75

# Initial AdaGrad accumulator value, which keeps updates small for words with few occurrences.
SHRINKAGE = 32

# Per-document sums produced by scoring.
SCORE_SUMS_SCHEMA = "n_known long, log_counts double, score double, prior_score double"

_BUFFER_BYTES = 3 << 20

OccurrenceBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Shard:
    """A shard's ``classes`` with their flattened ``tokens`` and ``counts``, which form the leaves of ``network``."""

    classes: pa.Table
    tokens: pa.Array
    counts: np.ndarray
    network: LogBilinear

    @classmethod
    def of(cls, classes: pa.Table, predictor: Predictor) -> "Shard":
        """Build a shard from rows sorted by class, loading their embeddings if present."""
        tokens, counts = (
            pc.list_flatten(classes[name]).combine_chunks()
            for name in ("tokens", "counts")
        )
        counts_by_class = np.split(
            counts.to_numpy(), np.flatnonzero(counts.to_numpy() == 0)[1:]
        )
        forest = Forest.of(
            [
                np.append(DISCOUNT * len(word_counts), word_counts[1:] - DISCOUNT)
                for word_counts in counts_by_class
            ]
        )
        network = LogBilinear.untrained(predictor, forest)
        if "embeddings" in classes.column_names:
            network.outputs.values.ravel()[:] = flatten_binary_array(
                classes["embeddings"].combine_chunks()
            )[0].view(np.float32)
        return cls(classes, tokens.cast(pa.large_binary()), counts.to_numpy(), network)

    def unseen(self, class_ids: np.ndarray) -> np.ndarray:
        """Return the ID of each class's unknown word."""
        return np.flatnonzero(self.counts == 0).take(
            class_ids - self.classes["class"][0].as_py()
        )

    def find(self, tokens: pa.Array, class_ids: np.ndarray) -> np.ndarray:
        """Look up each token's word ID, falling back to the unknown word of its class."""
        return pc.coalesce(
            pc.index_in(tokens, self.tokens), self.unseen(class_ids)
        ).to_numpy()


def train_rare_words(
    encoded: DataFrame, vocabulary: Vocabulary, predictor: Predictor
) -> DataFrame:
    """Return the vocabulary's classes with ``embeddings`` for their tree nodes, trained on the ``encoded`` texts."""

    def train_shard(
        shard_id: int, shard: Shard, occurrence_batches: OccurrenceBatches
    ) -> Iterator[Columns]:
        rng = np.random.default_rng(shard_id)
        shard.network.outputs.squares[:] = SHRINKAGE
        for records, word_ids in occurrence_batches:
            # Train the unknown word on a sample of each word's occurrences, in proportion to the count discounted.
            unk_rate = DISCOUNT / shard.counts[word_ids]
            unk_records = records[rng.random(len(word_ids)) < unk_rate]
            word_ids = np.append(word_ids, shard.unseen(unk_records["class"]))
            weights = np.append(1 - unk_rate, np.ones(len(unk_records)))
            shard.network.train_outputs(
                np.vstack([records["context"], unk_records["context"]]).T,
                word_ids,
                weights,
                rng,
            )
        embeddings = shard.network.outputs.values.reshape(
            len(shard.network.forest.parents), -1
        )
        bounds = np.append(0, np.flatnonzero(shard.network.forest.parents < 0) + 1)
        class_columns = shard.classes.select(
            ["shard", "class", "tokens", "counts"]
        ).columns
        yield *(column.combine_chunks() for column in class_columns), to_binary_array(
            embeddings, embeddings.strides[0] * bounds
        )

    n_replicas = np.ones(vocabulary.symbols.n_shards, np.int64)
    schema = f"{CLASSES_SCHEMA}, embeddings binary"
    return _map_shards(
        vocabulary.classes,
        n_replicas,
        encoded,
        vocabulary.symbols,
        predictor,
        train_shard,
        schema,
    )


def score_rare_words(
    encoded: DataFrame, classes: DataFrame, symbols: SymbolTable, predictor: Predictor
) -> DataFrame:
    """Score rare tokens in ``encoded`` within their classes, returning partial ``SCORE_SUMS_SCHEMA`` sums by ``row``.

    A word that was rare in training may be very common here, so shards are replicated by load to mitigate skew.
    """

    def score_shard(
        _: int, shard: Shard, occurrence_batches: OccurrenceBatches
    ) -> Iterator[Columns]:
        log_counts = np.log10(shard.counts + 1)
        for records, word_ids in occurrence_batches:
            bounds = run_bounds(records["row"])
            token_log_counts = log_counts[word_ids]
            terms = (
                token_log_counts > 0,
                token_log_counts,
                *shard.network.log_probabilities(records["context"].T, word_ids),
            )
            yield records["row"][bounds[:-1]], *(
                segment_sums(values, bounds) for values in terms
            )

    shard_loads = _count_occurrences(encoded, symbols)
    load_per_replica = np.clip(
        SHARD_LOAD,
        shard_loads.sum() / MAX_GROWTH,
        2 * shard_loads.sum() / MIN_SHARDS + 1,
    )
    n_replicas = 1 + (shard_loads // load_per_replica).astype(np.int64)
    return _map_shards(
        classes,
        n_replicas,
        encoded,
        symbols,
        predictor,
        score_shard,
        f"row long, {SCORE_SUMS_SCHEMA}",
    )


def _count_occurrences(encoded: DataFrame, symbols: SymbolTable) -> np.ndarray:
    class_to_shard = symbols.shards
    dtype = symbols.kind

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        class_counts = np.zeros(len(class_to_shard))
        for batch in batches:
            class_counts += np.bincount(
                flatten_binary_array(batch["symbols"])[0].view(dtype),
                minlength=len(class_to_shard),
            )[: len(class_to_shard)]
        shard_counts = np.bincount(class_to_shard, class_counts)
        yield np.flatnonzero(shard_counts), shard_counts[shard_counts > 0]

    partial_counts = map_partitions(
        encoded.select("symbols"), count_partition, "shard int, count double"
    )
    totals = (
        partial_counts.groupBy("shard").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["shard"].to_numpy(), totals["count"].to_numpy(), symbols.n_shards
    )


def _map_shards(
    classes: DataFrame,
    n_replicas: np.ndarray,
    encoded: DataFrame,
    symbols: SymbolTable,
    predictor: Predictor,
    func: Callable[[int, Shard, OccurrenceBatches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard replica, streaming its occurrences as batches of (records, word IDs)."""
    broadcast_predictor = encoded.sparkSession.sparkContext.broadcast(predictor)
    record_dtype = _record_dtype(symbols)

    def process_replica(
        replica_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterable[Columns]:
        groups = (group for _, group in runs(batches, "is_parcel"))
        shard = Shard.of(pa.Table.from_batches(next(groups)), broadcast_predictor.value)

        def unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            records = flatten_binary_array(batch["records"])[0].view(record_dtype)
            tokens = to_binary_array(
                flatten_binary_array(batch["seen"])[0], offsets(records["length"])
            )
            return records, shard.find(tokens, records["class"])

        return func(
            replica_id,
            shard,
            map(
                unpack_batch,
                coalesce_batches(chain.from_iterable(groups), _BUFFER_BYTES),
            ),
        )

    replicas = pa.table(
        {
            "shard": np.repeat(np.arange(len(n_replicas)), n_replicas),
            "copy": np.arange(n_replicas.sum()),
        }
    )
    replicated = classes.join(
        broadcast(
            encoded.sparkSession.createDataFrame(replicas, "shard int, copy int")
        ),
        "shard",
    )
    combined = union_all(
        replicated, _pack_occurrences_by_shard(encoded, symbols, n_replicas)
    ).withColumn("is_parcel", col("class").isNull())
    return stream_groups(
        combined,
        "copy",
        len(replicas),
        ["is_parcel", "class", "seen"],
        process_replica,
        schema,
    )


def _pack_occurrences_by_shard(
    encoded: DataFrame, symbols: SymbolTable, n_replicas: np.ndarray
) -> DataFrame:
    """Pack each batch's occurrences by shard replica (``copy``) into ``records`` and concatenated tokens (``seen``)."""
    broadcast_routing = encoded.sparkSession.sparkContext.broadcast(
        (symbols, n_replicas, offsets(n_replicas))
    )

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        symbols, n_replicas, replica_offsets = broadcast_routing.value
        contexts, targets, _ = symbols.read(batch)
        rare_idx, (lengths, bounds) = np.flatnonzero(
            targets < symbols.n_classes
        ), flatten_binary_array(batch["lengths"])
        records = np.empty(len(rare_idx), _record_dtype(symbols))
        records["row"], records["length"] = (
            np.repeat(batch["row"].to_numpy(), np.diff(bounds)),
            lengths,
        )
        records["context"], records["class"] = (
            contexts.take(rare_idx, axis=1).T,
            targets[rare_idx],
        )

        shard_ids = symbols.shards.take(targets[rare_idx])
        salts = mix64(batch["row"].to_numpy().view(np.uint64)).view(np.int64)
        replica_ids = replica_offsets.take(shard_ids) + np.repeat(
            salts, np.diff(bounds)
        ) % n_replicas.take(shard_ids)
        order = np.argsort(
            replica_ids.astype(np.min_scalar_type(replica_offsets[-1])), kind="stable"
        )
        bounds = run_bounds(replica_ids[order])
        token_bytes, token_offsets = flatten_binary_array(
            to_binary_array(
                flatten_binary_array(batch["rare"])[0], offsets(lengths)
            ).take(order)
        )
        packed_records = to_binary_array(
            records.take(order).view(np.uint8), records.itemsize * bounds
        )
        return (
            replica_ids[order[bounds[:-1]]],
            packed_records,
            to_binary_array(token_bytes, token_offsets[bounds]),
        )

    return map_partitions(
        encoded.select("row", "symbols", "rare", "lengths"),
        lambda batches: map(
            pack_batch, slice_batches_by_bytes(batches, column="symbols")
        ),
        "copy int, records binary, seen binary",
    )


def _record_dtype(symbols: SymbolTable) -> np.dtype:
    context_field = "context", symbols.kind, CONTEXT_TOKENS
    return np.dtype(
        [("row", "<i8"), context_field, ("class", symbols.kind), ("length", "u1")]
    )
