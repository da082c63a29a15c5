import re
from random import Random

import numpy as np

from shelfwork.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import EDGE_CASE_DOCS, documents, folded, generate_words
from tests.support import assert_same_rows, make_df, collect_sorted_rows

BENCHMARK_WORDS = generate_words(1, 40)
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


def reference_contamination(docs, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text)))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions |= set(range(start, start + length))
                    item_ids |= matched_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_winnowing_covers_every_window_with_low_density():
    ngram_hashes = np.random.default_rng(0).integers(0, 2**64, 7_000, np.uint64)
    selected_positions = winnow(ngram_hashes, np.arange(len(ngram_hashes) - 5), 6)
    assert np.diff(selected_positions).max() <= 6 and len(
        selected_positions
    ) < 0.31 * len(ngram_hashes)


def test_edge_cases_and_all_offsets_match_brute_force(spark):
    rng = Random(0)
    items = [
        (1, " ".join(BENCHMARK_WORDS)),
        (1, " ".join(BENCHMARK_WORDS)),
        (10, " ".join(BENCHMARK_WORDS[5:25])),
        (2, "Three short words"),
        (3, "zü"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (None, "nameless item"),
        (6, "la " * 30),
        (7, " ".join(rng.choices("xy", k=400))),
    ]
    docs = [
        (
            start,
            "noise " * start
            + " ".join(BENCHMARK_WORDS[start : start + 12 + start % 2]),
        )
        for start in range(28)
    ]
    docs += [(100 + i, " ".join(rng.choices("xy", k=40))) for i in range(30)]
    docs += [
        (200, "THREE, short...words; three short"),
        (201, "words ZÜ zü"),
        (202, "la " * 13),
        (203, "la " * 12),
    ]
    docs += [
        (204, "a nameless item"),
        (205, " ".join(generate_words(2, 150_000) + BENCHMARK_WORDS)),
        *[(None, "zü")] * 2,
        *EDGE_CASE_DOCS,
    ]
    result_df = find_contamination(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(
        collect_sorted_rows(result_df, *COLUMNS),
        list(reference_contamination(docs, items)),
    )


def test_overlapping_hits_merge_into_spans(cluster_like):
    text = " ".join(
        [
            "x",
            *BENCHMARK_WORDS[:15],
            "y",
            "y",
            *BENCHMARK_WORDS[10:30],
            *BENCHMARK_WORDS[:13],
        ]
    )
    benchmark_df = benchmark(
        cluster_like,
        [(1, " ".join(BENCHMARK_WORDS)), (2, " ".join(BENCHMARK_WORDS[12:16]))],
    )
    result_df = find_contamination(documents(cluster_like, [(1, text)]), benchmark_df)
    assert collect_sorted_rows(result_df, "spans", "n_hit") == [
        ([{"start": 1, "end": 16}, {"start": 18, "end": 51}], 48)
    ]


def test_drops_document_at_exactly_five_percent_contamination(spark):
    docs = documents(
        spark,
        [
            (
                n_clean_words,
                " ".join(BENCHMARK_WORDS[:13] + generate_words(3, n_clean_words)),
            )
            for n_clean_words in (247, 248)
        ],
    )
    filtered_df = drop_contaminated(
        docs, benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    )
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(248,)]


def test_empty_tables(spark):
    assert (
        collect_sorted_rows(
            find_contamination(documents(spark, []), benchmark(spark, [(1, "one")]))
        )
        == []
    )
    assert collect_sorted_rows(
        find_contamination(documents(spark, [(1, "one")]), benchmark(spark, [])),
        *COLUMNS,
    ) == [(1, 1, 0, [], False)]
