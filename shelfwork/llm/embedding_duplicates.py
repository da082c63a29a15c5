"""Group near-duplicate embeddings using multi-probe E8 lattice hashing.

In each hash table, a vector probes its home cell and the nearest neighbouring cell. Labels with more vectors get
longer hashes, keeping unrelated collisions rare at any scale. Each probe carries only a 64-bit SimHash signature.
Embeddings are fetched to verify cosine similarity only for pairs that collide and have similar signatures. Dense cells
skip candidate pair generation; their links are found by ``embedding_crowds``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    log,
    size,
    struct,
)

from shelfwork.llm.components import label_components
from shelfwork.llm.embedding_crowds import (
    TILE_SIDE,
    find_links_in_dense_cells,
    normalize_vectors,
    visits,
)
from shelfwork.llm.lattice import (
    LatticeHash,
    max_hamming_distance,
    simhash_signatures,
    collision_reduction_per_block,
)
from shelfwork.llm.tasks import Columns, lists, map_partitions
from shelfwork.operators.joins import prefilter_by_keys, spread_join
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.operators.scratch import (
    freeing_shuffles,
    materialize,
    materialize_and_measure,
)

THRESHOLD = 0.98

# False negative rate for a pair exactly at the threshold. It drops sharply above the threshold.
MISS_RATE = 1e-3

# Fraction of the miss rate allocated to the signature filter. The rest goes to the hash tables.
SIGNATURE_MISSES = 0.1

MIN_BLOCKS = 3

# Cells with more probes than this are treated as dense.
SMALL_CELL = 16

_VECTORS_PER_STEP = 1024


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings`` (vec_id, embedding, label).

    Vectors with the same label and dimension are linked if their hashes collide and their double-precision cosine
    similarity is at least ``threshold``. Each connected component is identified by its minimum id, which is kept.

    A row has no links if its label or id is null, or if its vector is null, empty, zero or contains a null or
    non-finite value. Rows with a null id also have no component. Identical vectors are always linked, and vectors are
    never truncated. Duplicate rows get the same result and count as one vector. If an id has several different vectors,
    one is chosen by hash. Empty input produces no rows, and extra columns are ignored regardless of their names.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the miss rate between 0 and 1"
        )
    with freeing_shuffles(embeddings.sparkSession):
        vectors = _filter_valid_vectors(embeddings)
        deduplicated = vectors.groupBy("vec_id").agg(
            F.min(struct("digest", "label")).alias("one")
        )
        ids = materialize(deduplicated.select("vec_id", "one.*"))
        nodes = materialize(
            _build_nodes(vectors, ids, threshold, (1 - SIGNATURE_MISSES) * miss_rate)
        )
        links = _find_links(
            nodes.drop("digest"), threshold, SIGNATURE_MISSES * miss_rate, tile_side
        )

    link_counts = links.groupBy(col("src").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = label_components(links.filter("src != dst")).toDF("node", "lowest")
    groups = nodes.join(link_counts, "node", "left").join(components, "node", "left")
    groups = groups.selectExpr(
        "digest",
        "coalesce(n_links, 0) + n_copies - 1 AS n_links",
        "coalesce(lowest, node) AS lowest",
    )
    results = spread_join(ids.select("vec_id", "digest"), groups, "digest", by="vec_id")
    return (
        embeddings.select("vec_id")
        .join(results, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(lowest, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep the vectors that can be linked and add a 128-bit ``digest`` to identify exact duplicates."""
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    return (
        embeddings.select(col("vec_id").cast("long"), "embedding", "label")
        .filter(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .withColumn(
            "digest",
            expr(
                "struct(xxhash64(1, label, embedding), xxhash64(2, label, embedding))"
            ),
        )
    )


def _build_nodes(
    vectors: DataFrame, ids: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Build one row per distinct vector with ``node`` (its minimum id), ``n_copies``, ``signature`` and ``cells``."""
    copy_counts = ids.groupBy("digest", "label").agg(
        F.min("vec_id").alias("node"), count("*").alias("n_copies")
    )
    n_blocks = greatest(
        ceil(log(collision_reduction_per_block(threshold), count("*"))), lit(MIN_BLOCKS)
    )
    hash_lengths = materialize(
        copy_counts.groupBy("label").agg(n_blocks.alias("n_blocks"))
    )
    distinct_lengths = hash_lengths.select("n_blocks").distinct().collect()
    hashers = {
        length: LatticeHash.finding(threshold, miss_rate, length)
        for (length,) in distinct_lengths
    }

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(_split_batches_by(batches, "n_blocks")):
            unit_vectors = normalize_vectors(batch["embedding"])
            cells = hashers[batch["n_blocks"][0].as_py()].cells(unit_vectors)
            yield *batch.columns, simhash_signatures(unit_vectors), lists(
                cells[0].size * np.arange(len(batch) + 1), cells.ravel()
            )

    distinct_vectors = vectors.groupBy("digest").agg(
        first("embedding").alias("embedding")
    )
    nodes = spread_join(
        copy_counts, hash_lengths, "label", by="node", keys_like=ids
    ).join(distinct_vectors, "digest")
    nodes = nodes.withColumn("n_dimensions", size("embedding"))
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    return map_partitions(
        nodes, hash_vectors, f"{input_schema}, signature long, cells array<long>"
    ).drop("n_blocks")


def _find_links(
    nodes: DataFrame, threshold: float, signature_miss_rate: float, tile_side: int
) -> DataFrame:
    """Return materialized ``(src, dst)`` edges connecting linked nodes; ``n_links`` sums to each src's link count."""
    is_dense = f"size(guests) > {SMALL_CELL}"
    cells, n_dense_cells = materialize_and_measure(
        _shared_cells(nodes), f"count_if({is_dense})"
    )
    max_distance = max_hamming_distance(threshold, signature_miss_rate)
    candidate_pairs = (
        _meetings(cells.filter(f"NOT {is_dense}"))
        .filter(f"bit_count(one.signature ^ other.signature) <= {max_distance}")
        .selectExpr("one.node AS src", "other.node AS dst")
        .distinct()
    )
    if not n_dense_cells:
        return _verify_pairs(materialize(candidate_pairs), nodes, threshold)

    dense_cells = materialize(cells.filter(is_dense).select("cell"))
    candidate_probes = prefilter_by_keys(
        visits(nodes.select("node", "label", "cells")), dense_cells
    )
    dense_nodes = materialize(
        candidate_probes.join(dense_cells, "cell", "semi").select("node").distinct()
    )
    dense_pairs = candidate_pairs.join(dense_nodes.toDF("src"), "src").join(
        dense_nodes.toDF("dst"), "dst"
    )
    sparse_links = _verify_pairs(
        materialize(candidate_pairs.join(dense_pairs, ["src", "dst"], "anti")),
        nodes,
        threshold,
    )
    return sparse_links.union(
        find_links_in_dense_cells(
            _fetch_nodes(nodes, dense_nodes), threshold, tile_side
        )
    )


def _shared_cells(nodes: DataFrame) -> DataFrame:
    """Return cells with multiple probes, collected as ``guests`` and capped map-side at ``SMALL_CELL + 1``."""
    probes = visits(nodes.select("node", "signature", "label", "cells"))
    probe_list = collect_list(struct("node", "signature", "is_home")).alias("guests")
    capped_probes = top_k_per_group(probes, ["cell"], ["node"], SMALL_CELL + 1)
    return capped_probes.groupBy("cell").agg(probe_list).filter("size(guests) > 1")


def _meetings(small_cells: DataFrame) -> DataFrame:
    return (
        small_cells.select("guests", explode("guests").alias("one"))
        .select("one", explode("guests").alias("other"))
        .filter("one.node > other.node AND (one.is_home OR other.is_home)")
    )


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _slice_batches(batches):
            cosines = np.einsum(
                "vc,vc->v",
                normalize_vectors(batch["src_embedding"]),
                normalize_vectors(batch["dst_embedding"]),
            )
            links = batch.select(["src", "dst", "src_copies", "dst_copies"]).filter(
                cosines >= threshold
            )
            yield links["src"], links["dst"], links["dst_copies"]
            yield links["dst"], links["dst"], links["src_copies"]

    endpoints = _fetch_nodes(
        nodes.drop("cells"),
        materialize(pairs.selectExpr("explode(array(src, dst)) AS node").distinct()),
    )
    src_nodes, dst_nodes = (
        endpoints.selectExpr(
            f"node {side}",
            "label",
            "n_dimensions",
            f"n_copies {side}_copies",
            f"embedding {side}_embedding",
        )
        for side in ("src", "dst")
    )
    embedding_pairs = pairs.join(src_nodes, "src").join(
        dst_nodes, ["dst", "label", "n_dimensions"]
    )
    return materialize(
        map_partitions(
            embedding_pairs, verify_partition, "src long, dst long, n_links long"
        )
    )


def _fetch_nodes(nodes: DataFrame, node_ids: DataFrame) -> DataFrame:
    return materialize(
        prefilter_by_keys(nodes, node_ids).join(node_ids, "node", "semi")
    )


def _split_batches_by(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch.filter(pc.equal(batch[column], value))
        for batch in batches
        for value in batch[column].unique()
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``_VECTORS_PER_STEP`` vectors with the same dimension."""
    for batch in _split_batches_by(batches, "n_dimensions"):
        yield from (
            batch.slice(start, _VECTORS_PER_STEP)
            for start in range(0, len(batch), _VECTORS_PER_STEP)
        )
