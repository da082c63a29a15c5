"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The n-gram with the minimum hash in each sliding window of words is selected as a fingerprint. Two texts that share a
window select the same fingerprint, so joining on fingerprints and extending each match finds every shared window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    struct,
    zip_with,
)

from shelfwork.llm.tasks import (
    Columns,
    lists,
    map_partitions,
    map_texts,
    row_key,
    text_bytes,
    slice_batches_by_bytes,
)
from shelfwork.llm.words import (
    NOT_ALPHANUMERIC,
    WordSpans,
    ngram_hashes,
    offsets,
    concat_ranges,
    split_words,
)
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize

WINDOW_SIZE = 13
NGRAM_SIZE = 8
CONTAMINATION_THRESHOLD_PERCENT = 5

# A Bloom filter prefilters the document scan. It uses one 64-bit word per benchmark fingerprint, up to 64 MiB.
MAX_BLOOM_FILTER_WORDS = 1 << 23

# ``before`` runs backwards from the n-gram and ``after`` forwards from its first word, both bounded by the window.
_FINGERPRINT_SCHEMA = "struct<fingerprint: long, window: int, position: long, before: array<binary>, after: array<binary>>"

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_SIZE,
    ngram_size: int = NGRAM_SIZE,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Measure the overlap between each row of ``docs`` (doc_id, text) and the ``benchmark`` items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A document word matches
    if it is part of ``window_size`` consecutive words of an item, or of an entire shorter item. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (matched word count), ``spans`` (matched word ranges), the sorted ``item_ids``, and
    ``contaminated``, which is true if there are matches and they cover at least ``threshold_percent`` of the words.

    The output has one row per input row, including duplicates and null ids. Null or empty texts have no words, so
    such items match nothing. Items that share an id are listed once; items with a null id match but are not listed.
    Texts are never truncated. Empty ``docs`` produce no rows, and an empty ``benchmark`` produces no matches. Extra
    columns are ignored regardless of their names.
    """
    return (
        _score_contamination(
            docs, benchmark, window_size, ngram_size, threshold_percent
        )
        .select(col("key.id").alias("doc_id"), "*")
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold_percent: float = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    scored = _score_contamination(
        docs, benchmark, WINDOW_SIZE, NGRAM_SIZE, threshold_percent
    )
    contaminated_keys = materialize(
        scored.filter("contaminated").select("key").distinct()
    )
    return (
        docs.select(row_key(), struct("*").alias("row"))
        .join(contaminated_keys, "key", "anti")
        .select("row.*")
    )


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, ngrams_per_window: int
) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, leftmost on ties. Windows must be sorted."""
    sort_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    window_mins = sort_keys[: max(len(hashes) - ngrams_per_window + 1, 0)].copy()
    for shift in range(1, ngrams_per_window):
        np.minimum(
            window_mins, sort_keys[shift : shift + len(window_mins)], out=window_mins
        )
    positions = (window_mins[window_starts] & _POSITION_MASK).view(np.int64)
    return positions[np.diff(positions, prepend=-1) != 0]


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    ngram_size: int,
    threshold_percent: float,
) -> DataFrame:
    item_fingerprints = materialize(
        _item_fingerprints(benchmark, window_size, ngram_size).distinct()
    )
    doc_fingerprints = _document_fingerprints(docs, item_fingerprints, ngram_size)
    doc_side = doc_fingerprints.select("key", inline("fingerprints"))
    item_side = item_fingerprints.selectExpr(
        "fingerprint",
        "window",
        "item_id",
        "before AS item_before",
        "after AS item_after",
    )
    matches = spread_join(
        doc_side, item_side, ["fingerprint", "window"], by=["key", "position"]
    ).select(
        "key",
        "item_id",
        "window",
        (col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (col("position") + _common_prefix_length("after", "item_after")).alias("end"),
    )
    coverage = _merge_overlapping_matches(
        matches.filter("end - start >= window").drop("window").distinct()
    )
    n_hit = coalesce("n_hit", lit(0))
    return doc_fingerprints.join(coverage, "key", "left").select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= threshold_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _item_fingerprints(
    benchmark: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Compute the fingerprints of each benchmark item, capping the window size at the item's length."""

    def fingerprint_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches):
            capped_sizes = np.minimum(
                split_words(batch["text"], NOT_ALPHANUMERIC).counts, window_size
            )
            for size in np.unique(capped_sizes[capped_sizes > 0]).tolist():
                items = batch.filter(capped_sizes == size)
                words = split_words(items["text"], NOT_ALPHANUMERIC)
                text_indices, fingerprints = _fingerprints(
                    words, words.hashes(), size, ngram_size
                )
                yield items["item_id"].take(text_indices), fingerprints

    items = benchmark.select("item_id", text_bytes())
    schema = f"item_id {items.dtypes[0][1]}, found {_FINGERPRINT_SCHEMA}"
    return (
        map_partitions(items, fingerprint_partition, schema)
        .select("item_id", "found.*")
        .drop("position")
    )


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, ngram_size: int
) -> DataFrame:
    """Compute each document's word count and Bloom-filtered fingerprints for every window size in the benchmark."""
    n_fingerprints, window_sizes = item_fingerprints.agg(
        count("*"), collect_set("window")
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(
            item_fingerprints, min(n_fingerprints + 1, MAX_BLOOM_FILTER_WORDS)
        )
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], NOT_ALPHANUMERIC)
        word_hashes = words.hashes()
        text_indices, fingerprints = zip(
            *(
                _fingerprints(words, word_hashes, size, ngram_size, bloom_filter.value)
                for size in window_sizes or [ngram_size]
            )
        )
        text_indices = np.concatenate(text_indices)
        sorted_by_text = pa.concat_arrays(fingerprints).take(
            np.argsort(text_indices, kind="stable")
        )
        return (
            batch["key"],
            words.counts,
            lists(
                offsets(np.bincount(text_indices, minlength=len(batch))), sorted_by_text
            ),
        )

    texts = docs.select(row_key(), text_bytes())
    schema = f"key {texts.dtypes[0][1]}, n_words long, fingerprints array<{_FINGERPRINT_SCHEMA}>"
    doc_fingerprints = materialize(map_texts(texts, fingerprint_batch, schema))
    bloom_filter.destroy()
    return doc_fingerprints


def _fingerprints(
    words: WordSpans,
    word_hashes: np.ndarray,
    window_size: int,
    ngram_size: int,
    bloom_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, pa.Array]:
    """Return the index of each fingerprint's source text, and the fingerprints with their context words."""
    k = min(ngram_size, window_size)
    ngrams = ngram_hashes(word_hashes, k)
    positions = winnow(
        ngrams,
        concat_ranges(words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0)),
        window_size - k + 1,
    )
    fingerprints = ngrams[positions].view(np.int64)
    if bloom_filter is not None:
        filter_indices, bit_masks = _bloom_filter_bits(fingerprints, len(bloom_filter))
        is_candidate = bloom_filter[filter_indices] & bit_masks == bit_masks
        positions = positions[is_candidate]
        fingerprints = fingerprints[is_candidate]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    positions_in_text = positions - words.bounds[text_indices]
    n_before = np.minimum(positions_in_text, window_size - k)
    n_after = np.minimum(words.bounds[text_indices + 1] - positions, window_size)
    fields = {
        "fingerprint": fingerprints,
        "window": np.full(len(fingerprints), window_size, np.int32),
        "position": positions_in_text,
        "before": lists(
            offsets(n_before), words.strings(-concat_ranges(1 - positions, n_before))
        ),
        "after": lists(
            offsets(n_after), words.strings(concat_ranges(positions, n_after))
        ),
    }
    return text_indices, pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _build_bloom_filter(item_fingerprints: DataFrame, n_words: int) -> np.ndarray:
    def compute_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _bloom_filter_bits(batch["fingerprint"].to_numpy(), n_words)
            for batch in batches
        )

    bit_masks = map_partitions(
        item_fingerprints.select("fingerprint"),
        compute_bit_masks,
        "word long, bits long",
    )
    merged_masks = bit_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    return bloom_filter


def _bloom_filter_bits(
    fingerprints: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's word index in the Bloom filter and the mask of its four bits in that word."""
    bit_masks = np.bitwise_or.reduce(
        [1 << (fingerprints >> shift & 63) for shift in (0, 6, 12, 18)]
    )
    return (fingerprints >> 24) % n_words, bit_masks


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = "reached IS NULL OR start > reached"
    merged = (
        matches.withColumn("reached", F.max("end").over(preceding_rows))
        .groupBy("key")
        .agg(
            expr("sum(greatest(end - greatest(start, reached), 0)) AS n_hit"),
            expr(
                f"sort_array(collect_list(if({is_span_start}, start, NULL))) AS start"
            ),
            expr(
                f"array_append(sort_array(collect_list(if({is_span_start}, reached, NULL))), max(end)) AS end"
            ),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )
    return merged.select(
        "key", "n_hit", arrays_zip("start", "end").alias("spans"), "item_ids"
    )
