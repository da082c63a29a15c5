"""Near-duplicate document detection using MinHash LSH with tensored banding (after Andoni and Indyk, 2006).

Each document gets m half-band keys, each built from a few MinHash values of its own, and every pair of them forms the
key of one LSH table. The number of hashes to compute therefore grows with the square root of the number of tables.
A half-band key unique to one document cannot cause a collision, so most documents never generate a table key.

Identical shingle sets are deduplicated first, and every candidate pair is verified against the full sets. Oversized
buckets are never expanded into all pairs; ``crowds`` finds their matches with an exact similarity join.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    explode,
    size,
    struct,
    xxhash64,
)

from shelfwork.llm import crowds, minhash
from shelfwork.llm.bloom import BlockedBloomFilter
from shelfwork.llm.components import label_components
from shelfwork.llm.tasks import Columns, lists, map_texts, row_key, text_bytes
from shelfwork.llm.words import offsets
from shelfwork.operators.joins import spread_join
from shelfwork.operators.scratch import materialize, materialize_and_measure

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# LSH false negative rate for a pair exactly at the threshold. It falls steeply above the threshold.
MISS_RATE = 1e-5

# Buckets with more members than this are oversized, and their nodes are flagged as ``crowded``.
SMALL_BUCKET = 8


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs`` (doc_id, text).

    Text is split on ASCII whitespace, with A to Z lowercased, and converted to a set of ``shingle_size``-word shingles.
    A shorter text forms a single shingle. Sets match if their Jaccard similarity is at least ``threshold``. Each
    connected component of matches is labelled with its lowest id, and that document is the one kept.

    Null or blank text has an empty set and matches nothing. A row with a null id also matches nothing; it is kept and
    has no component. Duplicate rows give duplicate results. Different texts with the same id are treated as versions
    of one document, so a match on one may pull the others into the same component. Texts are never truncated, empty
    input gives empty output, and extra columns are ignored regardless of name.
    """
    grouped = _assign_duplicate_groups(docs, threshold, shingle_size, miss_rate)
    return grouped.select(
        col("key.id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, with all columns, deduplicated by id and text."""
    key_counts = (
        _assign_duplicate_groups(docs, threshold, shingle_size, MISS_RATE)
        .groupBy("key", "kept")
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    keyed_rows = docs.select(row_key(), struct("*").alias("row"))
    deduplicated = keyed_rows.join(duplicate_keys.select("key"), "key", "anti")
    repeated_keys = duplicate_keys.filter("kept").select("key")
    if not repeated_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
        )
        ranked = keyed_rows.join(repeated_keys, "key", "semi").withColumn(
            "place", row_number
        )
        deduplicated = deduplicated.union(ranked.filter("place = 1").drop("place"))
    return deduplicated.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_size: int, miss_rate: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(row_key(), text_bytes())
    sketches = materialize(
        _compute_sketches(
            texts, shingle_size, minhash.required_half_bands(threshold, miss_rate)
        )
    )
    classes = materialize(
        sketches.filter("n_shingles > 0 AND key.id IS NOT NULL")
        .groupBy("digest", "halves")
        .agg(F.min("key.id").cast("long").alias("node"))
    )
    labels = _components(
        texts,
        materialize(_find_lsh_buckets(classes)),
        shingle_size,
        Fraction(threshold).limit_denominator(10**6),
    )
    digest_labels = classes.join(labels, "node", "left").selectExpr(
        "digest", "coalesce(label, node) AS label"
    )
    component_expr = "if(key.id IS NULL, NULL, coalesce(label, key.id))"
    return spread_join(sketches, digest_labels, "digest", "left", by="key").selectExpr(
        "key",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"key.id <=> {component_expr} AS kept",
    )


def _compute_sketches(
    texts: DataFrame, shingle_size: int, n_half_bands: int
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(batch["text"], shingle_size)
        half_bands = lists(
            n_half_bands * np.arange(len(sets) + 1),
            minhash.half_band_keys(sets, n_half_bands).ravel(),
        )
        return (
            batch["key"],
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            half_bands,
        )

    return map_texts(
        texts,
        sketch_batch,
        f"key {texts.dtypes[0][1]}, n_shingles long, digest binary, halves array<long>",
    )


def _find_lsh_buckets(classes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, n_members)`` rows for the LSH buckets that contain more than one shingle set."""
    shared_half_bands = crowds.shared(
        classes.select("node", explode("halves").alias("half")), "half"
    )
    table_keys = (
        shared_half_bands.groupBy("node")
        .agg(collect_set("half").alias("halves"))
        .select("node", "halves", explode("halves").alias("first"))
        .select("node", "first", explode("halves").alias("second"))
        .filter("first < second")
        .select("node", xxhash64("first", "second").alias("bucket"))
    )
    return crowds.shared(materialize(table_keys), "bucket")


def _components(
    texts: DataFrame, buckets: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each node connected to a lower one by verified edges, with its component's lowest node as ``label``."""
    nodes = materialize(
        buckets.groupBy("node").agg(
            (F.max("n_members") > SMALL_BUCKET).alias("crowded")
        )
    )
    sets = materialize(_compute_node_shingles(texts, nodes, shingle_size))
    small_buckets = buckets.filter(col("n_members") <= SMALL_BUCKET)
    bucket_pairs = (
        small_buckets.join(nodes.filter("NOT crowded"), "node", "semi")
        .join(small_buckets.selectExpr("bucket", "node AS other"), "bucket")
        .selectExpr("greatest(node, other) AS src", "least(node, other) AS dst")
    )
    prefix_index = materialize(
        crowds.build_prefix_index(sets.filter("crowded"), threshold)
    )
    candidates = materialize(
        bucket_pairs.union(crowds.pair_with_representatives(prefix_index))
        .filter("src != dst")
        .distinct()
    )
    edges = materialize(_confirmed(candidates, sets, threshold))
    labels = label_components(edges)

    merge_candidates, n_cross_component = materialize_and_measure(
        crowds.find_merge_candidates(prefix_index, labels), "count_if(is_outsider)"
    )
    if not n_cross_component:
        return labels
    merge_edges, n_merge_edges = materialize_and_measure(
        crowds.link_merge_candidates(merge_candidates, sets, threshold), "count(*)"
    )
    return label_components(edges.union(merge_edges)) if n_merge_edges else labels


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, shingle_size: int
) -> DataFrame:
    """Compute the shingle sets of the given nodes. A Bloom filter prunes other texts before the shuffle."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(batch["text"], shingle_size)
        shingles = lists(
            offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )
        return batch["node"], batch["crowded"], shingles

    prefiltered = BlockedBloomFilter.of(nodes, "node").screen(
        texts.selectExpr("bigint(key.id) AS node", "text"), "node"
    )
    node_texts = prefiltered.join(nodes, "node").distinct()
    return map_texts(
        node_texts, shingle_batch, "node long, crowded boolean, shingles array<long>"
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep the ``(src, dst)`` pairs whose exact Jaccard similarity meets ``threshold``. ``dst`` may be very skewed."""
    paired_sets = spread_join(
        pairs, sets.selectExpr("node AS dst", "shingles AS others"), "dst", by="src"
    ).join(sets.selectExpr("node AS src", "shingles"), "src")
    intersection_size = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return paired_sets.filter(
        crowds.is_similar(intersection_size, total_size, threshold)
    ).select("src", "dst")
