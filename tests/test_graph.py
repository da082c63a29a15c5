import random
from datetime import date, timedelta
from itertools import combinations

import pytest

from shelfwork.audiences import overlap, pairs
from shelfwork.audiences.rings import detect_review_rings
from shelfwork.graph import algorithms
from tests.support import (
    assert_same_rows,
    track_shuffle_write_bytes,
    make_df,
    collect_sorted_rows,
)

EDGE_SCHEMA = "src bigint, dst bigint"
DAY = date(2020, 1, 1)


def reference_bfs(edges: set[tuple], targets: list[int]) -> list[tuple]:
    visited = frontier = {node: (0, node) for node in targets}
    while frontier:
        candidates = sorted(
            ((frontier[dst], src) for src, dst in edges if dst in frontier),
            reverse=True,
        )
        frontier = {
            src: (hops + 1, target)
            for (hops, target), src in candidates
            if src not in visited
        }
        visited = visited | frontier
    return sorted((node, *nearest) for node, nearest in visited.items())


def test_connected_components_on_long_randomly_ordered_chains(spark):
    nodes = random.Random(5).sample(range(2000), 2000)
    chains = [nodes[:1500], nodes[1500:1999], nodes[1999:]]
    edges_df = make_df(
        spark, EDGE_SCHEMA, [pair for chain in chains for pair in zip(chain, chain[1:])]
    )
    labels_df = algorithms.connected_components(
        spark.range(2000).toDF("node"), edges_df
    )
    assert collect_sorted_rows(labels_df, "node", "label") == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


@pytest.mark.parametrize(
    ("length", "budget"), [(400, algorithms.MIN_SHORTCUT_BUDGET), (16, 0)]
)
def test_nearest_targets_matches_bfs_with_and_without_shortcuts(
    spark, monkeypatch, length, budget
):
    monkeypatch.setattr(algorithms, "PLAIN_SEARCH_STEPS", 2)
    monkeypatch.setattr(algorithms, "MIN_SHORTCUT_BUDGET", budget)
    rng = random.Random(7)
    edges = {(n + 2, n) for n in range(length)} | {
        (n, n + rng.choice([-1, 1, 2, 3])) for n in range(1, length)
    }
    edges |= {(-1, -2), (-2, -1)}
    result_df = algorithms.nearest_targets(
        make_df(spark, EDGE_SCHEMA, sorted(edges)), spark.range(2).toDF("node")
    )
    assert collect_sorted_rows(result_df) == reference_bfs(edges, [0, 1])


def test_triangle_count_avoids_pair_explosion_at_hub_node(spark):
    n_spokes = 100_000
    wheel_edges_df = spark.range(1, n_spokes + 1).selectExpr(
        f"stack(2, 0L, id, id, id % {n_spokes} + 1) AS (src, dst)"
    )
    counts_df = (
        algorithms.count_triangles(wheel_edges_df)
        .groupBy("degree", "n_triangles")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(3, 2, n_spokes), (n_spokes, n_spokes, 1)]


def test_k_core_iteratively_removes_low_degree_nodes(spark):
    edges_df = make_df(
        spark, EDGE_SCHEMA, [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 5), (8, 9)]
    )
    assert collect_sorted_rows(algorithms.k_core(edges_df, 2)) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_high_volume_reviewers_are_counted_without_pair_explosion(spark):
    high_volume_df = spark.range(100_001).selectExpr(
        "string(id) AS asin", "explode(array('x', 'y', 'z')) AS customer_id"
    )
    review_df = high_volume_df.union(
        make_df(
            spark,
            "asin string, customer_id string",
            [(a, c) for a in "12" for c in "ab"],
        )
    )
    assert collect_sorted_rows(pairs.co_reviewed_products(review_df)) == [
        ("1", "2", 5, 2.00003)
    ]
    assert collect_sorted_rows(pairs.similar_audiences(review_df)) == [
        ("1", "2", 5, 1.0)
    ]


def test_tiled_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(overlap, "TILE_SIDE", 2)
    review_df = make_df(
        spark,
        "asin string, customer_id string",
        [(a, c) for a in "1234567" for c in "abcdef"],
    )
    assert collect_sorted_rows(pairs.co_reviewed_products(review_df)) == [
        (*pair, 6, 1.0) for pair in combinations("1234567", 2)
    ]


def test_prunes_candidates_when_high_volume_reviewers_alone_meet_min_overlap(
    spark, monkeypatch
):
    original_meeting = overlap.meeting
    comparison_counts = []

    def meeting_spy(*args):
        comparison_counts.append(original_meeting(*args).count())
        return original_meeting(*args)

    monkeypatch.setattr(overlap, "meeting", meeting_spy)
    product_reviewers_expr = (
        "transform(array('a', 'b', 'c'), letter -> concat(letter, greatest(id, 1)))"
    )
    review_df = spark.range(100_000).selectExpr(
        "string(id) AS asin",
        f"explode(split('vwxyz', '') || {product_reviewers_expr}) AS customer_id",
    )
    assert collect_sorted_rows(pairs.similar_audiences(review_df)) == [
        ("0", "1", 8, 1.0)
    ]
    assert sum(comparison_counts) < 100


def test_pair_generation_shuffles_customer_ids_only_once(cluster_like):
    review_df = cluster_like.range(40_000).selectExpr(
        "string(id % 10000 * 2 + id DIV 20000) AS asin",
        "sha2(string(id % 20000), 512) AS customer_id",
    )
    with track_shuffle_write_bytes(cluster_like) as shuffle_bytes:
        actual = collect_sorted_rows(
            pairs.co_reviewed_products(review_df), "n_shared", "affinity"
        )
    assert actual == 10_000 * [(2, 2.0)]
    customer_id_bytes = 128 * 20_000
    assert sum(n_bytes >= customer_id_bytes for n_bytes in shuffle_bytes) == 1


def make_account_reviews(accounts, products, rating, days_apart, votes=2, first_day=0):
    return [
        (
            asin,
            account,
            DAY + timedelta(days=first_day + days_apart * n),
            rating,
            votes,
            votes,
        )
        for account in accounts.split()
        for n, asin in enumerate(products.split())
    ]


def run_review_rings(spark, reviews):
    product_rows = [
        (0, asin) for asin in {row[0] for row in reviews} - {"unknown", None}
    ]
    review_df = make_df(spark, "review", [(n, *row) for n, row in enumerate(reviews)])
    return detect_review_rings(review_df, make_df(spark, "product", product_rows))


def test_distinguishes_rings_from_organic_reviewers_editions_and_shared_accounts(spark):
    reviews = [
        *make_account_reviews("fan1 fan2 fan3 shared", "up1 up2 up3", 5, 3),
        *make_account_reviews("foe1 foe2 foe3", "down1 down2 down3 unknown", 1, 1),
        *make_account_reviews("bystander", "up1 other1 other2", 5, 1),
        *make_account_reviews(
            "reader1 reader2 reader3", "hardback paperback audio", 5, 0
        ),
        *make_account_reviews(
            "reader4", "hardback paperback audio", 3, 0, first_day=60
        ),
        *make_account_reviews("slow1 slow2 slow3", "part1 part2 part3", 5, 40),
        *make_account_reviews("pair1 pair2 shared", "liked1 liked2 liked3", 5, 1),
        *make_account_reviews(
            "shared", " ".join(f"any{n}" for n in range(40)), 5, 0, first_day=3
        ),
        *[(asin, "critic", DAY, 2, 2, 0) for asin in ("up2", "up3")],
        (None, None, DAY, 5),
    ]
    expected_lift_ring = [
        ("fan1", "lift", f"fan{n}", 3, DAY, DAY + timedelta(6), 3, 3, 0.6, 0.2, 1.0)
        for n in (1, 2, 3)
    ]
    expected_sink_ring = [
        ("foe1", "sink", f"foe{n}", 3, DAY, DAY + timedelta(2), 3, 3, None, None, 0.75)
        for n in (1, 2, 3)
    ]
    assert_same_rows(
        collect_sorted_rows(run_review_rings(spark, reviews).drop("chance")),
        expected_lift_ring + expected_sink_ring,
    )


def test_detects_single_day_ring_without_votes_and_ring_of_established_accounts(spark):
    reviews = make_account_reviews(
        "bot1 bot2 bot3", "a b c d", 5, 0, votes=0
    ) + make_account_reviews("old1 old2 old3", "e f g h", 1, 1)
    for account in ("old1", "old2", "old3"):
        reviews += make_account_reviews(
            account,
            " ".join(f"{account}-{n}" for n in range(196)),
            1,
            1,
            first_day=-400,
        )
    actual = collect_sorted_rows(
        run_review_rings(spark, reviews), "ring", "customer_id", "n_products", "focus"
    )
    assert actual == [
        (f"{prefix}1", f"{prefix}{n}", 4, focus)
        for prefix, focus in (("bot", 1), ("old", 0.02))
        for n in (1, 2, 3)
    ]


def test_detects_rings_despite_decoys_and_high_volume_members_and_ignores_best_sellers(
    cluster_like,
):
    def make_ids(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    reviews = [
        row
        for ring in "abcd"
        for row in make_account_reviews(
            make_ids(ring, 6), make_ids(ring.upper(), 5), 5, 0
        )
    ]
    reviews += make_account_reviews("decoy", make_ids("A", 5), 4, 0)
    reviews += make_account_reviews("late-decoy", make_ids("B", 5), 4, 0, first_day=90)
    reviews += [
        row
        for n in range(5)
        for row in make_account_reviews(
            make_ids(f"reader{n}-", 3), f"B{n}", 3, 0, first_day=200
        )
    ]
    reviews += (
        make_account_reviews("c0", make_ids("X", 45), 5, 0)
        + make_account_reviews("c1", make_ids("Y", 45), 5, 0)
        + make_account_reviews("d0 d1", make_ids("Z", 45), 5, 0)
    )
    # The shared account overlaps each ring on some products; three unrelated accounts rate the same best sellers highly.
    reviews += make_account_reviews(
        "shared", f"A0 A1 B0 C0 C1 C2 D0 {make_ids('W', 300)}", 5, 0, votes=1
    )
    reviews += make_account_reviews(make_ids("stranger", 3), make_ids("HIT", 3), 5, 1)
    reviews += [
        row
        for n in range(3)
        for row in make_account_reviews(
            make_ids(f"buyer{n}-", 40), f"HIT{n}", 4, 0, first_day=300
        )
    ]

    actual = run_review_rings(cluster_like, reviews).toArrow()
    assert collect_sorted_rows(
        actual, "ring", "customer_id", "ring_size", "n_products"
    ) == [(f"{ring}0", f"{ring}{n}", 6, 5) for ring in "abcd" for n in range(6)]
    chance_by_customer = dict(collect_sorted_rows(actual, "customer_id", "chance"))
    assert chance_by_customer["c2"] < 1e-4 * chance_by_customer[
        "c0"
    ] and chance_by_customer["c0"] == pytest.approx(chance_by_customer["c1"])
