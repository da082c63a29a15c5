from fractions import Fraction
from random import Random

import numpy as np
import pytest

from shelfwork.llm import crowds, minhash, near_duplicates
from shelfwork.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    reference_connected_components,
    generate_words,
    tokenize_on_whitespace,
)
from tests.support import collect_sorted_rows


def apply_random_edits(words, seed, n_edits):
    rng, words = Random(seed), list(words)
    for replacement in generate_words(10_000 + seed, n_edits):
        words[rng.randrange(len(words))] = replacement
    return words


def reference_near_duplicates(texts, threshold):
    def build_shingles(words):
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    def is_near_duplicate(i, j):
        return shingle_sets[i] and len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold * len(shingle_sets[i] | shingle_sets[j])

    shingle_sets = [build_shingles(tokenize_on_whitespace(text)) for text in texts]
    components = reference_connected_components(
        list(range(len(texts))), is_near_duplicate
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


def test_half_band_collision_rate_follows_jaccard_similarity():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, (400, 100), np.uint64)
    collisions = minhash.half_band_keys(
        list(shingle_hashes[:, :90]), 20
    ) == minhash.half_band_keys(list(shingle_hashes[:, 10:]), 20)
    assert collisions.mean() == pytest.approx(
        0.8**minhash.HASHES_PER_HALF_BAND, abs=0.02
    )
    assert collisions.sum(axis=1).var() == pytest.approx(20 * 0.512 * 0.488, rel=0.25)


def test_clusters_chains_and_borderline_pairs_match_brute_force(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(crowds, "TILE_SHINGLES", 5_000)
    base_words, shared_prefix, chain_words, borderline_words = (
        generate_words(seed, n_words) for seed, n_words in enumerate((120, 24, 400, 24))
    )
    texts = [apply_random_edits(base_words, seed, 1 + seed % 3) for seed in range(150)]
    texts += [
        shared_prefix + generate_words(100 + seed, seed % 6) for seed in range(60)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 7)]
    texts += [
        borderline_words,
        borderline_words[:21],
        borderline_words[5:],
        ["Few", "words"],
        ["few", "WORDS"],
        ["words", "few"],
        ["la"] * 5,
        ["la"] * 50,
        [],
    ]
    texts = [" ".join(words) for words in texts]
    Random(0).shuffle(texts)
    result_df = group_near_duplicates(documents(cluster_like, enumerate(texts)), 0.85)
    assert collect_sorted_rows(result_df) == reference_near_duplicates(
        texts, Fraction(85, 100)
    )


def test_comparisons_scale_linearly_with_cluster_size(spark, monkeypatch):
    verify_pairs = near_duplicates._confirmed
    pair_counts = []

    def verify_pairs_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", verify_pairs_spy)
    base_words = generate_words(1, 150)
    boilerplate = generate_words(2, 60)
    texts = [base_words] + [
        apply_random_edits(base_words, seed, 2) for seed in range(2_000)
    ]
    texts += [boilerplate + generate_words(50_000 + seed, 10) for seed in range(2_000)]
    result_df = group_near_duplicates(documents(spark, enumerate(map(" ".join, texts))))
    assert result_df.filter("kept").count() == 2_001 and sum(pair_counts) < 4 * len(
        texts
    )


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(1, 100_000)
    docs = [
        *EDGE_CASE_DOCS,
        (9005, "said  TWICE."),
        (9006, "A text without an id."),
        (1, " ".join(long_doc_words)),
        (2, " ".join(long_doc_words[9:])),
    ]
    assert collect_sorted_rows(group_near_duplicates(documents(spark, docs))) == [
        (None, 1, None, True),
        (1, 99_996, 1, True),
        (2, 99_987, 1, False),
        *[(doc_id, 0, doc_id, True) for doc_id in (9001, 9002, 9003)],
        *[(9004, 1, 9004, True)] * 2,
        (9005, 1, 9004, False),
        (9006, 1, 9006, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCS,
            (9005, "said twice."),
            (9001, "Another text under the same id."),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (9001,),
        (9001,),
        (9002,),
        (9003,),
        (9004,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(group_near_duplicates(documents(spark, []))) == []
