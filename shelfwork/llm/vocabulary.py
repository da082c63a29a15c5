"""Count the tokens in a corpus and encode its texts as symbols for a language model.

A *symbol* is either a frequent token or a class of rare tokens. Rare tokens are bucketed into classes by a *signature*
of their first two bytes and last byte, and skewed buckets are split by hash. The number of symbols of each kind grows
with the square root of the corpus size. Consecutive classes form a *shard*, the unit that a task processes at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfwork.llm.tallies import collect_most_frequent
from shelfwork.llm.tasks import (
    Columns,
    coalesce_batches,
    lists,
    map_partitions,
    map_texts,
    stream_groups,
    text_bytes,
    slice_batches_by_bytes,
)
from shelfwork.llm.words import (
    WordSpans,
    to_bytes_list,
    to_binary_array,
    flatten_binary_array,
    mix64,
    offsets,
    concat_ranges,
    run_bounds,
    split_words,
)
from shelfwork.operators.ranking import union_all
from shelfwork.operators.scratch import materialize

CONTEXT_TOKENS = 3

# Base limit on frequent tokens, their minimum count, and the number of signature buckets, even for a small corpus.
FREQUENT_TOKENS = 1 << 15
LEAST_FREQUENT_COUNT = 4
SPELLINGS = 2048

# Cap on the extra frequent tokens, and on the extra classes, for larger corpora. Keeps data sent to a task under 100 MB.
MAX_GROWTH = 1 << 18

# Target load per shard, subject to a minimum shard count. A rare token's load is its count plus LOAD_PER_TOKEN.
SHARD_LOAD = 1 << 21
LOAD_PER_TOKEN = 16
MIN_SHARDS = 8

# Longer tokens are replaced by their digest, prefixed with a space so they cannot collide with a real word.
TOKEN_BYTES = 64

# Each class lists its out-of-vocabulary placeholder (null, with a count of 0) first, followed by its rare tokens.
CLASSES_SCHEMA = "shard int, class long, tokens array<binary>, counts array<long>"

_SLICE_BYTES, _COUNTED_BYTES = 3 << 20, 48 << 20


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and lowercase A-Z, returning tokens and text offsets. An empty token ends each text."""
    words = split_words(texts)
    with_end_token = replace(
        words, starts=np.append(0, words.starts), ends=np.append(0, words.ends)
    )
    tokens = with_end_token.strings(
        np.insert(np.arange(1, len(with_end_token.starts)), words.bounds[1:], 0)
    )
    is_long = pc.greater(pc.binary_length(tokens), TOKEN_BYTES)
    if digests := [
        b" " + sha256(word).digest() for word in to_bytes_list(tokens.filter(is_long))
    ]:
        tokens = pc.replace_with_mask(tokens, is_long, pa.array(digests, tokens.type))
    return tokens, offsets(words.counts + 1)


@dataclass(frozen=True)
class SymbolTable:
    """Mapping from tokens to symbol ids: classes first, then ``frequent`` tokens, then the start-of-text symbol.

    Signature ``i`` covers the classes in ``[spelled[i], spelled[i + 1])``, and class ``c`` belongs to ``shards[c]``.
    ``counts`` holds the number of occurrences of each class and frequent token.
    """

    frequent: pa.Array
    spelled: np.ndarray
    shards: np.ndarray
    counts: np.ndarray

    @property
    def n_classes(self) -> int:
        return len(self.shards)

    @property
    def n_shards(self) -> int:
        return int(self.shards[-1]) + 1

    @property
    def start(self) -> int:
        return len(self.counts)

    @property
    def kind(self) -> np.dtype:
        return np.min_scalar_type(self.start)

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol id of each token, including out-of-vocabulary tokens."""
        frequent_indices = pc.index_in(tokens, self.frequent).fill_null(-1).to_numpy()
        symbol_ids = (self.n_classes + frequent_indices).astype(self.kind)
        rare_positions = np.flatnonzero(frequent_indices < 0)
        symbol_ids[rare_positions] = self.classes(tokens.take(rare_positions))
        return symbol_ids

    def classes(self, tokens: pa.Array) -> np.ndarray:
        """Return the class id of each token, treating every token as rare."""
        signatures, hashes = _signatures_and_hashes(tokens)
        return self.spelled[signatures] + hashes % np.diff(self.spelled)[signatures]

    def read(
        self, encoded: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack ``encode_texts`` rows into contexts (preceding symbols, nearest first), symbols and text offsets."""
        data, byte_offsets = flatten_binary_array(encoded["symbols"])
        symbol_ids = data.view(self.kind)
        text_offsets = byte_offsets // self.kind.itemsize
        contexts = np.stack(
            [np.roll(symbol_ids, lag) for lag in range(1, CONTEXT_TOKENS + 1)]
        )
        for lag, lagged_ids in enumerate(contexts, 1):
            lagged_ids[
                concat_ranges(text_offsets[:-1], np.minimum(np.diff(text_offsets), lag))
            ] = self.start
        return contexts, symbol_ids, text_offsets


@dataclass(frozen=True)
class Vocabulary:
    """Total and distinct token counts, with frequent tokens in ``symbols`` and rare tokens in ``classes``.

    The ``classes`` table follows ``CLASSES_SCHEMA``.
    """

    n_tokens: int
    n_distinct: int
    symbols: SymbolTable
    classes: DataFrame


def count_vocabulary(docs: DataFrame, n_frequent: int | None = None) -> Vocabulary:
    """Compute exact token counts for the ``text`` column of ``docs`` and build the symbol table from them.

    ``n_frequent`` overrides the limit on frequent tokens, which is otherwise derived from the corpus size.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_arrays = (
            tokenize(batch["text"])[0].cast(pa.binary())
            for batch in slice_batches_by_bytes(batches)
        )
        for token_batch in coalesce_batches(
            (pa.record_batch({"token": tokens}) for tokens in token_arrays),
            _COUNTED_BYTES,
        ):
            yield pc.value_counts(token_batch["token"]).flatten()

    partial_counts_df = map_partitions(
        docs.select(text_bytes()), count_tokens, "token binary, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    if n_frequent is None:
        n_frequent = FREQUENT_TOKENS + min(
            isqrt(counts_df.agg(F.sum("count")).first()[0] or 0), MAX_GROWTH
        )
    top_tokens = collect_most_frequent(
        counts_df.filter(col("count") >= LEAST_FREQUENT_COUNT), n_frequent
    ).sort_by("token")
    rare_df = (
        counts_df.filter(col("count") < pc.min(top_tokens["count"]).as_py())
        if len(top_tokens)
        else counts_df
    )
    n_rare, n_occurrences = _count_by_signature(rare_df)
    frequent_tokens = top_tokens["token"].combine_chunks().cast(pa.large_binary())
    symbols = _build_symbol_table(
        frequent_tokens, n_occurrences + LOAD_PER_TOKEN * (n_rare + 1)
    )

    classes_df = materialize(_build_class_table(rare_df, symbols), replacing=counts_df)
    class_counts = (
        classes_df.select("class", "count")
        .toArrow()
        .sort_by("class")["count"]
        .to_numpy()
    )
    symbols = replace(
        symbols, counts=np.append(class_counts, top_tokens["count"].to_numpy())
    )
    return Vocabulary(
        int(symbols.counts.sum()),
        len(top_tokens) + int(n_rare.sum()),
        symbols,
        classes_df.drop("count"),
    )


def encode_texts(texts: DataFrame, symbols: SymbolTable) -> DataFrame:
    """Encode each row of ``texts`` (key, text) as ``symbols``, concatenated ``rare`` tokens and their ``lengths``."""
    broadcast_symbols = texts.sparkSession.sparkContext.broadcast(symbols)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokens, text_offsets = tokenize(batch["text"])
        symbol_ids = broadcast_symbols.value.of(tokens)
        rare_positions = np.flatnonzero(symbol_ids < broadcast_symbols.value.n_classes)
        (rare_bytes, byte_offsets), rare_offsets = flatten_binary_array(
            tokens.take(rare_positions)
        ), rare_positions.searchsorted(text_offsets)
        return (
            batch["key"],
            to_binary_array(symbol_ids, symbol_ids.itemsize * text_offsets),
            to_binary_array(rare_bytes, byte_offsets[rare_offsets]),
            to_binary_array(np.diff(byte_offsets).astype(np.uint8), rare_offsets),
        )

    schema = f"key {texts.dtypes[0][1]}, symbols binary, rare binary, lengths binary"
    return map_texts(texts, encode_batch, schema, _SLICE_BYTES)


def _count_by_signature(counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct tokens and total occurrences for each signature."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (_signatures_and_hashes(batch["token"])[0], batch["count"])
            for batch in batches
        )

    signatures_df = map_partitions(
        counts_df, compute_signatures, "spelling int, count long"
    )
    totals = np.zeros((SPELLINGS, 2), np.int64)
    for signature, *aggregates in (
        signatures_df.groupBy("spelling").agg(count("*"), F.sum("count")).collect()
    ):
        totals[signature] = aggregates
    return totals[:, 0], totals[:, 1]


def _build_symbol_table(frequent_tokens: pa.Array, loads: np.ndarray) -> SymbolTable:
    """Build a symbol table with zeroed counts, sizing classes and shards from the per-signature ``loads``."""
    n_shards = min(max(ceil(loads.sum() / SHARD_LOAD), MIN_SHARDS), MAX_GROWTH)
    n_splits = min(max(sqrt(loads.sum()), n_shards), MAX_GROWTH)
    load_fractions = loads / loads.sum()
    n_classes = np.ceil(load_fractions * n_splits).astype(np.int64)
    class_fractions = np.repeat(load_fractions / n_classes, n_classes)
    shards = ((np.cumsum(class_fractions) - class_fractions / 2) * n_shards).astype(
        np.int32
    )
    return SymbolTable(
        frequent_tokens,
        offsets(n_classes),
        shards,
        np.zeros(len(shards) + len(frequent_tokens), np.int64),
    )


def _build_class_table(counts_df: DataFrame, symbols: SymbolTable) -> DataFrame:
    broadcast_symbols = counts_df.sparkSession.sparkContext.broadcast(symbols)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            class_ids = broadcast_symbols.value.classes(batch["token"])
            yield broadcast_symbols.value.shards[class_ids], class_ids, *batch.columns

    def group_by_class(_: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = pa.concat_batches(list(batches))
        rows = rows.sort_by(
            [("class", "ascending"), ("token", "ascending")], null_placement="at_start"
        )
        class_offsets = run_bounds(rows["class"].to_numpy())
        first_rows = rows.take(class_offsets[:-1])
        list_columns = (lists(class_offsets, rows[name]) for name in ("token", "count"))
        yield first_rows["shard"], first_rows["class"], *list_columns, np.add.reduceat(
            rows["count"].to_numpy(), class_offsets[:-1]
        )

    observed_df = map_partitions(
        counts_df, assign_classes, "shard int, class long, token binary, count long"
    )
    oov_rows = pa.table(
        {"shard": symbols.shards, "class": np.arange(symbols.n_classes)}
    )
    tokens_df = union_all(
        observed_df,
        counts_df.sparkSession.createDataFrame(oov_rows).withColumn("count", lit(0)),
    )
    return stream_groups(
        tokens_df,
        "shard",
        symbols.n_shards,
        [],
        group_by_class,
        f"{CLASSES_SCHEMA}, count long",
    )


def _signatures_and_hashes(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's signature, derived from its first two bytes and last byte, and a hash of the full token."""
    data, byte_offsets = flatten_binary_array(tokens)
    starts = byte_offsets[:-1]
    ends = byte_offsets[1:]
    padded = np.append(data, np.zeros(8, np.uint8))
    first, second, last = (
        padded[positions].astype(np.uint64)
        for positions in (starts, starts + 1, ends - 1)
    )
    packed_affixes = (first << 16 | last) * (ends > starts) | (second << 8) * (
        ends > starts + 1
    )
    hashes = WordSpans(
        padded.tobytes(), starts, ends, np.array([0, len(tokens)])
    ).hashes()
    return (mix64(packed_affixes) % SPELLINGS).view(np.int64), hashes.view(np.int64)
