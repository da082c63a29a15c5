from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwork.llm import embedding_crowds, embedding_duplicates
from shelfwork.llm.embedding_duplicates import group_similar_embeddings
from shelfwork.llm.lattice import ROOTS, LatticeHash, cells_collide, nearest_points
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import track_shuffle_write_bytes, make_df, collect_sorted_rows


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>, label int", rows)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    nearest = nearest_points(points)
    assert (
        len(ROOTS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ ROOTS.T).max() <= 1


@pytest.mark.parametrize("n_blocks", [3, 7])
def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not(n_blocks):
    rng = np.random.default_rng(0)
    lsh = LatticeHash.finding(0.98, 0.001, n_blocks)
    anchors = l2_normalize(rng.normal(size=(3_000, 64)))
    unrelated = l2_normalize(rng.normal(size=(3_000, 64)))

    def collision_rate(vectors, n_probes=2):
        return (
            cells_collide(
                lsh.cells(anchors)[..., :n_probes], lsh.cells(vectors)[..., :n_probes]
            )
            .any(axis=1)
            .mean()
        )

    neighbors = generate_vectors_at_cosine(anchors, 0.98, rng)
    assert collision_rate(neighbors) >= 0.995 > collision_rate(neighbors, n_probes=1)
    assert collision_rate(unrelated) <= 0.001


def test_10x_input_maintains_recall_at_under_2x_cost_per_vector(
    cluster_like, monkeypatch, tmp_path
):
    find_candidate_pairs = embedding_duplicates._meetings
    comparisons_per_vector = []
    bytes_per_vector = []

    def candidate_pairs_spy(cells):
        comparisons_per_vector.append(
            find_candidate_pairs(cells).count() / len(vectors)
        )
        return find_candidate_pairs(cells)

    monkeypatch.setattr(embedding_duplicates, "_meetings", candidate_pairs_spy)
    for n_vectors in (4_000, 40_000):
        rng = np.random.default_rng(n_vectors)
        n_pairs = n_vectors // 20
        vectors = l2_normalize(rng.normal(size=(n_vectors, 64)))
        vectors[-2 * n_pairs : -n_pairs] = generate_vectors_at_cosine(
            vectors[n_pairs : 2 * n_pairs], 0.9799, rng
        )
        vectors[-n_pairs:] = generate_vectors_at_cosine(vectors[:n_pairs], 0.9801, rng)
        columns = {
            "vec_id": range(n_vectors),
            "embedding": list(np.float32(vectors)),
            "label": [1] * n_vectors,
        }
        pq.write_table(pa.table(columns), tmp_path / str(n_vectors))
        df = cluster_like.read.parquet(str(tmp_path / str(n_vectors)))
        with track_shuffle_write_bytes(cluster_like) as shuffle_bytes:
            duplicates = collect_sorted_rows(
                group_similar_embeddings(df).filter("NOT kept"),
                "vec_id",
                "component_id",
            )
        bytes_per_vector.append(sum(shuffle_bytes) / n_vectors)
        assert {vec_id - component_id for vec_id, component_id in duplicates} == {
            n_vectors - n_pairs
        } and len(duplicates) >= 0.99 * n_pairs
    assert (
        comparisons_per_vector[1] < 2 * comparisons_per_vector[0] < 20
        and 0 < bytes_per_vector[1] < 1.5 * bytes_per_vector[0]
    )


def test_tiled_cells_count_each_edge_once(cluster_like):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 32))
    dense_cluster = centroids[0] + rng.normal(
        0, np.linspace(0.01, 0.2, 90)[:, None], (90, 32)
    )
    vectors = rng.permutation(
        np.vstack([dense_cluster, centroids, centroids[:9], 3 * centroids[:2]])
    ).astype(np.float32)
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        list(range(len(vectors))), lambda i, j: adjacency[i, j]
    )
    df = embeddings(cluster_like, zip(components, vectors.tolist(), labels.tolist()))
    result_df = group_similar_embeddings(df, miss_rate=1e-6, tile_side=16)
    assert collect_sorted_rows(result_df) == [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def test_dense_cluster_edges_are_counted_without_pairwise_comparisons(
    spark, monkeypatch
):
    build_tiles = embedding_crowds._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tile_row_counts.append(build_tiles(*args).count())
        return build_tiles(*args)

    monkeypatch.setattr(embedding_crowds, "_tiles", tiles_spy)
    vectors = 1 + np.random.default_rng(0).normal(0, 0.03, (4_000, 16))
    df = embeddings(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    )
    assert set(
        collect_sorted_rows(group_similar_embeddings(df), "n_links", "component_id")
    ) == {(3_999, 0)}
    assert tile_row_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (None, 1),
        ([], 1),
        ([0, 0], 1),
        ([1, None], 1),
        ([1, nan], 1),
        ([1, inf], 1),
        ([1, 0], None),
    ] * 2
    rows = [(100 + i, *row) for i, row in enumerate(invalid_rows)]
    rows += [
        (1, [1, 0], 1),
        (1, [1, 0], 1),
        (2, [3e38, 0], 1),
        (3, [1, 0], 2),
        (4, [1, 0, 0], 1),
        (None, [1, 0], 1),
    ]
    rows += [(5, [0.5] * 20_000, 1), (6, [0.25] * 20_000, 1)]
    assert collect_sorted_rows(group_similar_embeddings(embeddings(spark, rows))) == [
        (None, 0, None, True),
        *[(1, 1, 1, True)] * 2,
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *[(100 + i, 0, 100 + i, True) for i in range(len(invalid_rows))],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(group_similar_embeddings(embeddings(spark, []))) == []
