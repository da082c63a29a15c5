from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle
from random import Random

import pytest

from shelfwork.llm import mixing
from shelfwork.llm.mixing import mix_sources, sample_mix, assign_round_robin_weights
from shelfwork.llm.queries import read_table, source_mix
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    tokenize_on_whitespace,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

WEIGHTS = {"web": 1, "books": 6, "code": 3, None: 1}


def make_docs_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", rows).coalesce(3)
    )


def make_weights_df(spark, weights):
    return make_df(spark, "source string, weight double", weights)


def generate_skewed_docs():
    rng = Random(0)
    sources = ["web"] * 6_000 + ["books"] * 200 + ["code"] * 1_500 + [None] * 900
    return [
        (doc_id, "word " * int(60 ** rng.random()), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(docs, weights, budget, max_epochs=2):
    """Return each source's size and target, redistributing capped sources' excess budget using exact fractions."""
    sizes, targets = Counter(), {}
    for _, text, source in docs:
        sizes[source] += len(tokenize_on_whitespace(text))
    while unallocated := [
        source for source in sizes if source in weights and source not in targets
    ]:
        words_per_weight = (
            Fraction(budget) * sizes.total() - sum(targets.values())
        ) / sum(weights[source] for source in unallocated)
        capped_targets = {
            name: max_epochs * sizes[name]
            for name in unallocated
            if words_per_weight * weights[name] > max_epochs * sizes[name]
        }
        targets |= capped_targets or {
            source: words_per_weight * weights[source] for source in unallocated
        }
    return {
        source: (size, float(targets.get(source, 0))) for source, size in sizes.items()
    }


def assert_meets_targets(mix, docs, targets):
    expected = [
        (doc_id, source, len(tokenize_on_whitespace(text)), *targets[source])
        for doc_id, text, source in docs
    ]
    assert_same_rows(
        collect_sorted_rows(mix, "doc_id", "source", "size", "source_size", "target"),
        expected,
    )
    rows = collect_sorted_rows(mix, "source", "size", "copies")
    for source, (_, target) in targets.items():
        source_rows = [
            (size, copies) for row_source, size, copies in rows if row_source == source
        ]
        assert (
            abs(sum(size * copies for size, copies in source_rows) - target)
            <= max(source_rows)[0] / 2 + 1e-6
        )
        assert all(0 <= copies <= 2 for _, copies in source_rows)


def test_histogram_sampling_matches_sorting_by_hash_and_is_monotonic_in_budget(
    cluster_like,
):
    docs = make_docs_df(cluster_like, generate_skewed_docs())
    budgets = [0, 0.1, 0.7, 1.5, 3]
    hashed_rows = collect_sorted_rows(
        docs.select("source", mixing._sampling_hash(7), mixing._size(), "doc_id")
    )
    expected = []
    for budget in budgets:
        for source, (_, target) in reference_targets(
            generate_skewed_docs(), WEIGHTS, budget
        ).items():
            candidates = [
                (size, doc_id)
                for row_source, _, size, doc_id in hashed_rows
                if row_source == source
            ] * 2
            abs_errors = [
                abs(cumulative_size - target)
                for cumulative_size in [0, *accumulate(size for size, _ in candidates)]
            ]
            copies = Counter(
                doc_id for _, doc_id in candidates[: abs_errors.index(min(abs_errors))]
            )
            expected += [
                (doc_id, budget, copies[doc_id]) for _, doc_id in set(candidates)
            ]
    mix = mix_sources(
        docs, make_weights_df(cluster_like, WEIGHTS.items()), budgets, seed=7
    )
    actual = collect_sorted_rows(mix, "doc_id", "budget", "copies")
    assert (
        actual == sorted(expected) == sorted(actual, key=lambda row: (row[0], row[2]))
    )


def test_sampled_documents_match_mix_plan_regardless_of_partitioning(spark):
    docs = make_docs_df(spark, generate_skewed_docs())
    weights = make_weights_df(spark, WEIGHTS.items())
    expected_copies = {
        doc_id: copies
        for doc_id, copies in collect_sorted_rows(
            mix_sources(docs, weights), "doc_id", "copies"
        )
        if copies
    }
    sampled_df = sample_mix(docs.repartition(11), weights)
    assert (
        sampled_df.columns == docs.columns
        and Counter(doc_id for (doc_id,) in collect_sorted_rows(sampled_df, "doc_id"))
        == expected_copies
    )
    assert not [
        node
        for node in ("Python", "Arrow", "Sort")
        if node in get_physical_plan(sampled_df)
    ]


def test_handles_edge_case_rows_and_weights(cluster_like):
    docs = [(*doc, None) for doc in EDGE_CASE_DOCS] + [
        (1, "long " * 500_000, "web"),
        (2, "a\xa0b\vc", "web"),
    ]
    docs += [(3, None, "empty"), (4, "no weight", "other"), (5, "zero weight", "zero")]
    weights = [
        ("web", 1),
        ("web", 2),
        (None, 1),
        ("empty", 9),
        ("zero", 0),
        ("zero", None),
        ("absent", 9),
    ]
    mix = mix_sources(
        make_docs_df(cluster_like, docs), make_weights_df(cluster_like, weights), [1.2]
    ).toArrow()
    assert_meets_targets(
        mix, docs, reference_targets(docs, {"web": 3, None: 1, "empty": 9}, 1.2)
    )


def test_tied_rows_are_sampled_together(spark):
    mix = mix_sources(
        make_docs_df(spark, [(1, "same row", "web")] * 10),
        make_weights_df(spark, [("web", 1)]),
        [0.4, 0.6],
    )
    assert Counter(collect_sorted_rows(mix, "budget", "copies")) == {
        (0.4, 0): 10,
        (0.6, 1): 10,
    }


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "～", "😀", None]
    weights = assign_round_robin_weights(
        make_docs_df(spark, [(0, "", source) for source in reversed(sources * 2)]),
        (5, 2, 1),
    )
    assert dict(collect_sorted_rows(weights)) == dict(zip(sources, cycle((5, 2, 1))))


def test_accepts_empty_input_and_rejects_empty_budgets(spark):
    docs = make_docs_df(spark, [])
    assert (
        collect_sorted_rows(mix_sources(docs, assign_round_robin_weights(docs, [1])))
        == []
    )
    with pytest.raises(ValueError, match="budget"):
        mix_sources(docs, make_weights_df(spark, []), [])


def test_sample_dataset_meets_source_targets(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    docs = collect_sorted_rows(
        read_table(spark, dataset_dir, "documents"), "doc_id", "text", "source"
    )
    weights = dict(zip(sorted({source for *_, source in docs}), cycle((5, 2, 1))))
    mix = source_mix(spark, dataset_dir).toArrow()
    assert_meets_targets(mix, docs, reference_targets(docs, weights, 1.5))
    assert all(
        sampled_size == size * copies
        for sampled_size, size, copies in collect_sorted_rows(
            mix, "taken", "size", "copies"
        )
    )
