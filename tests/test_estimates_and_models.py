from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import expr, lower
from shelfwork.models import product_group, sales_rank, similar_products
from shelfwork.sources.store import read_tables
from tests.support import (
    assert_same_rows,
    track_shuffle_write_bytes,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def tables(spark, data_dir):
    names = ("product", "review", "product_similar", "product_category")
    return dict(zip(names, read_tables(spark, str(data_dir / "sf0.001"), *names)))


def test_predictions_ignore_held_out_labels_and_title_case(tables):
    modified_df = tables["product"].withColumns(
        {
            "group_name": expr("if(product_id % 5 = 0, 'Other', group_name)"),
            "title": lower("title"),
        }
    )
    results = (
        product_group.classify_product_group(df)
        for df in (tables["product"], modified_df)
    )
    assert_same_rows(
        *(collect_sorted_rows(result, "asin", "predicted_group") for result in results)
    )


def test_held_out_ranks_do_not_leak_into_estimates(tables):
    modified_rank = expr("if(product_id % 5 = 0 AND sales_rank > 0, 1, sales_rank)")
    variants = (
        tables,
        tables | {"product": tables["product"].withColumn("sales_rank", modified_rank)},
    )
    results = (sales_rank.estimate_sales_rank(**inputs) for inputs in variants)
    assert_same_rows(
        *(collect_sorted_rows(result, "asin", "estimated_rank") for result in results)
    )


def test_held_out_edges_do_not_leak_into_suggestions(tables):
    train_edges_df = tables["product_similar"].join(
        tables["product"].filter("product_id % 5 = 0"), "asin", "left_anti"
    )
    variants = (tables, tables | {"product_similar": train_edges_df})
    assert_same_rows(
        *(
            collect_sorted_rows(similar_products.suggest_similar_products(**inputs))
            for inputs in variants
        )
    )


def test_single_training_class_is_always_predicted(spark):
    product_df = make_df(
        spark, "product", [(1, "a", "", "Book"), (5, "b", "unseen words", "Toy")]
    )
    assert collect_sorted_rows(
        product_group.classify_product_group(product_df), "predicted_group"
    ) == 2 * [("Book",)]


def test_classifier_distinguishes_hundreds_of_classes(spark):
    product_df = make_df(
        spark,
        "product",
        [(n, str(n), f"the word{n % 601}", f"group{n % 601}") for n in range(3005)],
    )
    assert (
        product_group.classify_product_group(product_df)
        .filter("predicted_group = group_name")
        .count()
        == 3005
    )


@pytest.mark.parametrize("category_size", [20, 200])
def test_shared_category_contributes_to_score_regardless_of_size(spark, category_size):
    product_ids = range(7 * category_size)
    product_df = make_df(
        spark, "product", [(n, str(n), "", "Book") for n in product_ids]
    )
    edges_df = make_df(
        spark, "product_similar", [(str(n), str(n % 21)) for n in product_ids[21:]]
    )
    category_links_df = make_df(
        spark, "product_category", [(str(n), n % 7) for n in product_ids]
    )
    suggestions = similar_products.suggest_similar_products(
        product_df, edges_df, category_links_df, make_df(spark, "review", [])
    )
    assert set(
        collect_sorted_rows(
            suggestions.selectExpr("int(asin) % 7 = int(similar_asin) % 7", "score > 0")
        )
    ) == {(True, True)}


def test_suggests_close_match_without_incoming_edges(spark):
    popular_prefixes = [f"hit{n}" for n in range(8)]
    matching_pairs = [(f"left{n}", f"right{n}") for n in range(30)]
    category_links = [
        (asin, 3 * n + offset)
        for n, pair in enumerate(matching_pairs)
        for asin in pair
        for offset in range(3)
    ]
    category_links += [
        (f"{prefix}-{category}", category)
        for prefix in popular_prefixes
        for category in range(3)
    ]
    category_links += [(asin, 100) for pair in matching_pairs[1:] for asin in pair]
    edges = [
        *matching_pairs[1:],
        *((f"fan{asin}", asin) for asin, _ in category_links if asin.startswith("hit")),
    ]
    asins = sorted({asin for asin, _ in [*category_links, *edges]})
    suggestions = similar_products.suggest_similar_products(
        make_df(spark, "product", [(1, asin, "", "Book") for asin in asins]),
        make_df(spark, "product_similar", edges),
        make_df(spark, "product_category", category_links),
        make_df(spark, "review", []),
    )
    assert collect_sorted_rows(
        suggestions.filter("asin = 'left0' AND place = 1"), "similar_asin"
    ) == [("right0",)]


def test_suggestions_match_brute_force_reference(cluster_like, monkeypatch):
    monkeypatch.setattr(similar_products, "NARROW_BREADTH", 8)
    rng = Random(0)
    asins = [f"p{n:03}" for n in range(250)]
    groups = {asin: rng.choice(["Book", "Book", "Toy", None]) for asin in asins}
    edges = {
        (src, asin)
        for src in asins[::2]
        for asin in rng.sample(asins[:90], 4)
        if asin != src
    }
    reviews = [
        (asin, str(int(60 ** rng.random())))
        for asin in asins
        for _ in range(rng.randint(0, 3))
    ]
    category_links = [
        (asin, category)
        for asin in asins
        for category in rng.sample(range(7), rng.randint(0, 3))
    ]

    asins_by_feature = defaultdict(set)
    popularity = Counter([*asins * 4, *(asin for _, asin in edges)])
    for kind, rows in enumerate(
        (
            map(reversed, edges),
            reviews,
            category_links,
            groups.items(),
            ((product, 0) for product in asins),
        )
    ):
        for asin, feature in rows:
            asins_by_feature[kind, feature if feature is not None else asin].add(asin)
    buckets = [
        ((kind, len(members).bit_length()), members)
        for (kind, _), members in asins_by_feature.items()
        if len(members) > 1
    ]

    def get_pair_signals(src, asin, n_excluded_edges):
        shared_features = [
            (bucket, len(members), sum(map(popularity.get, members)))
            for bucket, members in buckets
            if {src, asin} <= members
        ]
        return [("back", 0, 1)] * ((asin, src) in edges) + [
            (
                bucket,
                size,
                (popularity[asin] - n_excluded_edges)
                / (total_popularity - n_excluded_edges - popularity[src]),
            )
            for bucket, size, total_popularity in shared_features
        ]

    exposures = Counter(
        bucket for bucket, members in buckets for asin in members if asin in asins[::2]
    )
    exposures["back"] = sum(asin in asins[::2] for _, asin in edges)
    attributions = Counter(
        bucket
        for edge in edges
        for bucket in {bucket for bucket, _, _ in get_pair_signals(*edge, 1)}
    )
    for _ in range(similar_products.ITERATIONS + 1):
        rates = {
            bucket: (round(attributions[bucket], 3) + 0.1) / (exposures[bucket] + 1)
            for bucket in ["back", *dict(buckets)]
        }
        attributions = Counter()
        for signals in (get_pair_signals(*edge, 1) for edge in edges):
            for bucket, _, share in signals:
                attributions[bucket] += (
                    rates[bucket]
                    * share
                    / sum(
                        rates[other_bucket] * other_share
                        for other_bucket, _, other_share in signals
                    )
                )

    def score_pair(src, asin):
        contributions = [
            (size, rates[bucket] * share)
            for bucket, size, share in get_pair_signals(src, asin, 0)
        ]
        return round(
            max(
                sum(score for size, score in contributions if size <= 8),
                *(score for _, score in contributions),
            ),
            13,
        )

    expected = [
        (src, rank, asin, pytest.approx(-neg_score))
        for src in asins[1::2]
        for rank, (neg_score, asin) in enumerate(
            sorted((-score_pair(src, dst), dst) for dst in asins if dst != src)[:5], 1
        )
    ]
    suggestions = similar_products.suggest_similar_products(
        make_df(
            cluster_like,
            "product",
            [(1, asin, "", group) for asin, group in groups.items()],
        ),
        make_df(cluster_like, "product_similar", edges),
        make_df(cluster_like, "product_category", category_links),
        make_df(cluster_like, "review", [(0, *row) for row in reviews]),
    )
    assert collect_sorted_rows(suggestions) == expected


def test_candidate_count_is_bounded_for_products_in_multiple_large_categories(
    spark, monkeypatch
):
    original_picks = similar_products._picks
    scored_counts = []

    def picks_spy(*args):
        scored_counts.append(original_picks(*args).count())
        return original_picks(*args)

    # The categories are the rows, columns and diagonals of a square grid, so no two products share more than one.
    monkeypatch.setattr(similar_products, "_picks", picks_spy)
    grid_df = spark.range(150 * 150).selectExpr(
        "id", "string(id) AS asin", "id DIV 150 AS x", "id % 150 AS y"
    )
    suggestions = similar_products.suggest_similar_products(
        grid_df.selectExpr("id AS product_id", "asin", "'Book' AS group_name"),
        grid_df.selectExpr(
            "asin", "string(150 * x + pmod(hash(id), 150)) AS similar_asin"
        ),
        grid_df.selectExpr(
            "asin", "explode(array(x, 150 + y, 300 + (x + y) % 150)) AS category_id"
        ),
        make_df(spark, "review", []),
    )
    n_query_products = suggestions.count() / 5
    features_per_product = 5
    candidates_per_feature = 6
    assert 4_500 <= n_query_products and scored_counts[0] <= n_query_products * (
        features_per_product * candidates_per_feature + 1
    )
    for pair in collect_sorted_rows(suggestions, "asin", "similar_asin"):
        (x, y), (other_x, other_y) = (divmod(int(asin), 150) for asin in pair)
        assert x == other_x or y == other_y or (x + y - other_x - other_y) % 150 == 0


def test_candidate_suggestions_are_shuffled_without_their_asins(spark):
    product_df = spark.range(3000).selectExpr("id", "md5(string(id)) AS asin")
    with track_shuffle_write_bytes(spark) as shuffle_bytes:
        suggestions = similar_products.suggest_similar_products(
            product_df.selectExpr("id AS product_id", "asin", "'Book' AS group_name"),
            make_df(spark, "product_similar", []),
            product_df.selectExpr(
                "asin",
                "explode(array(id DIV 30, 100 + id % 100, 200 + id % 101)) AS category_id",
            ),
            make_df(spark, "review", []),
        ).toArrow()
    n_candidates = 3000 * 3 * 29
    assert suggestions.num_rows == 15_000
    assert sum(shuffle_bytes) < 16 * n_candidates
