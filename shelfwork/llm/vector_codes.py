"""Compress embeddings to a few bytes each using product quantization.

Vectors are split into subvectors, and k-means trains one codebook per subspace on all vectors. Vectors are stored in
blocks along with the distance bounds from ``nearest_entries``. Each iteration rewrites the blocks within their
partitions, so vectors are never shuffled and losing an executor costs at most one iteration. Only each block's partial
sums are aggregated to update the codebooks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, posexplode, struct

from shelfwork.llm.nearest_entries import (
    BOUNDS_DTYPE,
    reassign,
    squared_distances,
    init_bounds,
)
from shelfwork.llm.tasks import Columns, lists, map_partitions
from shelfwork.llm.words import to_binary_array, flatten_binary_array
from shelfwork.operators.scratch import materialize, materialize_and_measure

N_PARTS, N_ENTRIES, N_ROUNDS = 8, 16, 6

# Fixed-point scale: components are multiplied by this value and rounded down.
SCALE = 4096

# Approximate number of vector components per block.
BLOCK_COMPONENTS = 1 << 17


@dataclass(frozen=True)
class QuantizedVectors:
    """Quantization result: ``codes`` has one row per vector; ``codebooks`` has axes (subspace, centroid, component).

    ``n_distances`` counts the distances computed in each assignment step, showing how much work the bounds pruned.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int
    n_distances: list[int]

    def decompress(self) -> DataFrame:
        """Reconstruct the approximate ``embedding`` of each ``vec_id`` from its code."""
        centroids = (self.codebooks + 0.5) / self.scale

        def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in _split_into_blocks(batches, centroids[:, :1].size):
                vectors = centroids[
                    np.arange(len(centroids)),
                    flatten_binary_array(batch["code"])[0].reshape(len(batch), -1),
                ]
                yield batch["vec_id"], lists(
                    vectors[0].size * np.arange(len(batch) + 1), vectors.ravel()
                )

        codes_df = self.codes.select("vec_id", "code")
        return map_partitions(
            codes_df,
            decode_partition,
            f"vec_id {codes_df.dtypes[0][1]}, embedding array<double>",
        )


@dataclass(frozen=True)
class _BlockLayout:
    """Block storage layout: axes (subspace, vector, component), using the smallest dtype that fits the values."""

    n_parts: int
    width: int
    scale: int
    kind: np.dtype

    def points(self, embeddings: pa.Array) -> np.ndarray:
        value_mask = (
            np.arange(self.n_parts * self.width)
            < embeddings.value_lengths().to_numpy()[:, None]
        )
        padded = np.zeros(value_mask.shape, self.kind)
        padded[value_mask] = np.floor(embeddings.flatten().to_numpy() * self.scale)
        return padded.reshape(len(embeddings), self.n_parts, self.width).swapaxes(0, 1)

    def read(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize the points and distance bounds from a batch containing a single block."""
        points = (
            flatten_binary_array(block["points"])[0]
            .view(self.kind)
            .reshape(self.n_parts, -1, self.width)
        )
        return (
            points.astype(np.int64),
            flatten_binary_array(block["bounds"])[0]
            .view(BOUNDS_DTYPE)
            .reshape(self.n_parts, -1)
            .copy(),
        )


def quantize_vectors(
    embeddings: DataFrame,
    n_parts: int = N_PARTS,
    n_entries: int = N_ENTRIES,
    n_rounds: int = N_ROUNDS,
    scale: int = SCALE,
    keep: Sequence[str] = (),
) -> QuantizedVectors:
    """Train codebooks on all ``embeddings`` (vec_id, embedding) and encode each vector.

    The codes table has ``vec_id``, the columns in ``keep``, a ``code`` with one byte per subspace, and ``error``: the
    squared distance to the assigned centroids, with components in units of 1 / ``scale``. Codebooks are initialized
    from the vectors with the lowest ids. Each iteration assigns every subvector to its nearest centroid, breaking ties
    by lowest index, and updates the centroid of each non-empty cluster to its mean, rounded down. Integer arithmetic
    is used throughout, so the result does not depend on partitioning.

    Rows are dropped if the vector is null or contains a null or non-finite value. Shorter vectors, including empty
    ones, are zero-padded to the longest, which may have any length, and then to a multiple of ``n_parts``. Rows are not
    deduplicated, null ids sort last, and equal ids are ordered by vector. With fewer than ``n_entries`` vectors there
    is one centroid per vector, and empty input produces no codes. Other columns are ignored regardless of name.
    Raises ``ValueError`` if ``scale`` makes a component large enough that the error could overflow 64 bits.
    """
    if n_parts < 1 or not 1 <= n_entries <= 256 or not 0 <= n_rounds <= 255:
        raise ValueError(
            "there must be at least one part, 1 to 256 entries and 0 to 255 rounds"
        )
    vectors_df = embeddings.select(
        struct("vec_id", *keep).alias("key"), col("embedding").cast("array<double>")
    )
    vectors_df = vectors_df.filter(
        "forall(embedding, x -> abs(x) < double('infinity'))"
    )
    layout = _infer_layout(vectors_df, n_parts, scale)
    seeds = (
        vectors_df.orderBy(asc_nulls_last("key.vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    codebook_history = [
        layout.points(seeds["embedding"].combine_chunks()).astype(np.int64)
    ]

    blocks_df, n_distances = vectors_df, []
    for iteration in range(n_rounds + 1):
        if iteration:
            codebook_history.append(_update_centroids(blocks_df, codebook_history[-1]))
        assigned_df = _assign_centroids(
            blocks_df,
            layout,
            np.stack(codebook_history, axis=1),
            vectors_df.dtypes[0][1],
        )
        blocks_df, n_computed = materialize_and_measure(
            assigned_df, "sum(n_distances)", replacing=blocks_df
        )
        n_distances.append(n_computed)
    codes_df = materialize(
        _extract_codes(
            blocks_df, layout, codebook_history[-1], vectors_df.dtypes[0][1]
        ),
        replacing=blocks_df,
    )
    return QuantizedVectors(
        codes_df.select("key.*", "code", "error"),
        codebook_history[-1],
        scale,
        n_distances,
    )


def _infer_layout(vectors_df: DataFrame, n_parts: int, scale: int) -> _BlockLayout:
    max_abs_expr = "max(greatest(array_max(embedding), -array_min(embedding)))"
    n_components, max_abs = vectors_df.selectExpr(
        "max(size(embedding))", max_abs_expr
    ).first()
    subvector_dim = ceil((n_components or 1) / n_parts)
    scaled_bound = (max_abs or 0) * scale + 1
    if 2 * scaled_bound >= sqrt(2**63 / (n_parts * subvector_dim)):
        raise ValueError(
            f"a component of {max_abs} is too large for a scale of {scale}"
        )
    return _BlockLayout(
        n_parts, subvector_dim, scale, np.min_scalar_type(-ceil(scaled_bound))
    )


def _assign_centroids(
    df: DataFrame, layout: _BlockLayout, codebook_history: np.ndarray, key_type: str
) -> DataFrame:
    """Return blocks with each subvector assigned to its nearest centroid in the latest codebooks.

    ``df`` contains vectors in the first iteration and blocks afterwards. The ``totals`` column holds each block's
    point count and component sums per subspace and centroid.
    """
    broadcast_history = df.sparkSession.sparkContext.broadcast(codebook_history)
    _, n_codebooks, n_entries, _ = codebook_history.shape

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        if n_codebooks > 1:
            yield from (
                (block["keys"], *layout.read(block))
                for block in _split_into_blocks(batches, BLOCK_COMPONENTS)
            )
            return
        for batch in _split_into_blocks(batches, layout.n_parts * layout.width):
            points = layout.points(batch["embedding"]).astype(np.int64)
            yield lists(np.array([0, len(batch)]), batch["key"]), points, init_bounds(
                points.shape[:2]
            )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for keys, points, bounds in iter_blocks(batches):
            n_distances = sum(map(reassign, points, bounds, broadcast_history.value))
            totals = np.zeros((layout.n_parts * n_entries, 1 + layout.width), np.int64)
            cluster_ids = (
                bounds["code"] + n_entries * np.arange(layout.n_parts)[:, None]
            ).ravel()
            for column, values in zip(
                totals.T, [1, *points.reshape(-1, layout.width).T]
            ):
                np.add.at(column, cluster_ids, values)
            yield keys, [points.astype(layout.kind).tobytes()], [bounds.tobytes()], [
                totals.ravel()
            ], [n_distances]

    schema = f"keys array<{key_type}>, points binary, bounds binary, totals array<long>, n_distances long"
    return map_partitions(df.drop("totals", "n_distances"), assign_partition, schema)


def _update_centroids(blocks_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    aggregated = (
        blocks_df.select(posexplode("totals"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    totals = (
        aggregated.sort_by("pos")["total"]
        .to_numpy()
        .reshape(*codebooks.shape[:2], 1 + codebooks.shape[2])
    )
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _extract_codes(
    blocks_df: DataFrame, layout: _BlockLayout, codebooks: np.ndarray, key_type: str
) -> DataFrame:
    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _split_into_blocks(batches, BLOCK_COMPONENTS):
            points, bounds = layout.read(block)
            centroids = codebooks[np.arange(layout.n_parts)[:, None], bounds["code"]]
            codes = to_binary_array(
                bounds["code"].T.tobytes(),
                np.arange(0, bounds.size + 1, layout.n_parts),
            )
            yield block["keys"].flatten(), codes, squared_distances(
                points, centroids
            ).sum(axis=0)

    return map_partitions(
        blocks_df.select("keys", "points", "bounds"),
        unpack_blocks,
        f"key {key_type}, code binary, error long",
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], components_per_row: int
) -> Iterator[pa.RecordBatch]:
    n_rows = ceil(BLOCK_COMPONENTS / max(components_per_row, 1))
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )
