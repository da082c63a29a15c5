from collections import Counter
from hashlib import sha256
from math import ceil, floor, inf, isfinite, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwork.llm.nearest_entries import reassign, init_bounds
from shelfwork.llm.queries import read_table, vector_codes
from shelfwork.llm.vector_codes import quantize_vectors
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def embeddings(spark, rows):
    return with_conflicting_columns(make_df(spark, SCHEMA, rows).coalesce(3))


def reference_codes(rows, n_parts=8, n_entries=16, n_rounds=6):
    """Return (vec_id, label, code, error) rows and the codebooks, using brute-force k-means in each subspace."""
    rows = [
        row
        for row in rows
        if row[1] is not None and all(x is not None and isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (inf if row[0] is None else row[0], row[1]))
    padded_dim = n_parts * ceil(max(len(vector) for _, vector, _ in rows) / n_parts)
    points = np.array(
        [
            [floor(4096 * x) for x in vector] + [0] * (padded_dim - len(vector))
            for _, vector, _ in rows
        ]
    )
    codes, errors, codebooks = [], 0, []
    for subvectors in np.split(points, n_parts, axis=1):
        centroids = subvectors[:n_entries].copy()
        for iteration in range(n_rounds + 1):
            distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for cluster in set(nearest) if iteration < n_rounds else ():
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codes, errors, codebooks = (
            [*codes, nearest],
            errors + distances.min(axis=1),
            [*codebooks, centroids.tolist()],
        )
    encoded_rows = [
        (row[0], row[2], bytes(code), error)
        for row, code, error in zip(rows, zip(*codes), errors.tolist())
    ]
    return encoded_rows, codebooks


def assert_matches_reference(spark, rows, **options):
    quantized = quantize_vectors(embeddings(spark, rows), keep=["label"], **options)
    expected, codebooks = reference_codes(
        collect_sorted_rows(make_arrow_table(SCHEMA, rows)), **options
    )
    assert_same_rows(collect_sorted_rows(quantized.codes), expected)
    assert quantized.codebooks.tolist() == codebooks
    return quantized


@settings(deadline=None, database=None)
@given(st.integers(0, 10_000), st.integers(1, 6), st.sampled_from([1, 10**8]))
def test_bounds_never_prune_closer_or_tied_centroid(seed, n_entries, scale):
    rng = np.random.default_rng(seed)
    points = scale * rng.integers(-4, 5, (60, 2)) + rng.integers(-1, 2, (60, 2))
    shifts = rng.integers(-1, 2, (12, n_entries, 2)) * (
        rng.random((12, n_entries, 1)) < 0.3
    )
    history = scale * rng.integers(-4, 5, (n_entries, 2)) + shifts.cumsum(axis=0)
    bounds = init_bounds((60,))
    for iteration, centroids in enumerate(history):
        reassign(points, bounds, history[: iteration + 1])
        assert (
            bounds["code"].tolist()
            == ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1).tolist()
        )


def test_oscillating_centroid_does_not_trigger_rescan():
    # The farther centroid's cumulative drift is 600, several times the point's distance margin of 100.
    history = np.array([[[0], [100 - 30 * (iteration % 2)]] for iteration in range(21)])
    points = np.array([[0]])
    bounds = init_bounds((1,))
    assert [
        reassign(points, bounds, history[: iteration + 1]) for iteration in range(21)
    ] == [3] + [0] * 20
    assert bounds["lower_round"] == bounds["upper_round"] == 0


def test_clustered_vectors_across_blocks_need_few_distances_and_have_low_reconstruction_error(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.2, (16, 64))[np.arange(9_000) % 16] + rng.normal(
        0, 0.01, (9_000, 64)
    )
    quantized = assert_matches_reference(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    )
    assert (
        quantized.n_distances[0]
        >= 9_000 * 8 * 16
        > 100 * max(quantized.n_distances[1:])
    )
    reconstructed = np.array(
        [vector for _, vector in collect_sorted_rows(quantized.decompress())]
    )
    assert np.sqrt(((reconstructed - vectors) ** 2).mean()) < 0.011


def test_edge_cases_and_ties_match_reference(cluster_like):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, (rng.integers(-2, 3, 4) / 4096).tolist(), vec_id % 2 or None)
        for vec_id in range(5, 200)
    ]
    rows += [
        (0, None, 1),
        (1, [1, None], 1),
        (2, [nan, 0], 1),
        (3, [0, -inf], 1),
        (None, [0.5] * 4, 1),
        (200, [], 1),
    ]
    rows += [(4, [1e-9, -1e-9, 0, 0, 0], 1)] * 2 + [(4, [-0.0], None)]
    assert_matches_reference(cluster_like, rows, n_parts=2, n_entries=5, n_rounds=3)


def test_handles_fewer_vectors_than_centroids_high_dimensions_and_large_values(spark):
    rows = [(1, [1_000.5, -1_000.5] * 10_000, 1), (2, [0.25], 1)]
    assert assert_matches_reference(spark, rows, n_rounds=1).codebooks.shape == (
        8,
        2,
        2_500,
    )


def test_rejects_values_that_overflow_integer_arithmetic(spark):
    with pytest.raises(ValueError, match="too large"):
        quantize_vectors(embeddings(spark, [(1, [3e38], 1)]))


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_no_valid_vectors(spark, rows):
    quantized = quantize_vectors(embeddings(spark, rows), n_rounds=1)
    assert (
        collect_sorted_rows(quantized.codes)
        == collect_sorted_rows(quantized.decompress())
        == []
        and not quantized.codebooks.size
    )


def test_sample_with_null_labels_matches_reference_k_means(spark, data_dir, tmp_path):
    rows = collect_sorted_rows(
        read_table(spark, str(data_dir / "sf0.01"), "embeddings")
    )
    rows = [(vec_id, vector, label or None) for vec_id, vector, label in rows]
    pq.write_table(make_arrow_table(SCHEMA, rows), tmp_path / "embeddings.parquet")
    (expected, codebooks), error_by_label = reference_codes(rows), Counter()
    for _, label, _, error in expected:
        error_by_label[label] += error
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    assert collect_sorted_rows(vector_codes(spark, str(tmp_path))) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, label, code, error in expected
    ]
