import os
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random
from typing import NamedTuple

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwork.llm import lockstep
from shelfwork.llm.alignment import (
    BYTE_LEVEL_TOKENIZER,
    PIECE_TOKENIZER,
    align_tokens,
    count_links,
    link_support,
    explode_links,
)
from shelfwork.llm.lockstep import (
    CUT,
    NEXT_A,
    NEXT_B,
    linked_token_positions,
    merge_token_boundaries,
)
from shelfwork.llm.queries import read_table, token_alignments
from shelfwork.operators.scratch import materialize
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_prose
from tests.support import assert_same_rows, make_df, collect_sorted_rows

PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(code): code for code in PRINTABLE_BYTES} | {
    chr(256 + i): code
    for i, code in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


class Plain(NamedTuple):
    """Reference alignment: both tokenizers' token IDs, groups as pairs of ID lists, and links as position pairs."""

    a: list[int]
    b: list[int]
    groups: list[tuple[list[int], list[int]]]
    links: list[tuple[int, int]]

    @property
    def pairs(self):
        return [(self.a[i], self.b[j]) for i, j in self.links]

    @property
    def notation(self):
        return ";".join(
            "|".join(",".join(map(str, side)) for side in group)
            for group in self.groups
        )


@cache
def tokenizers():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    byte_tokenizer = Tokenizer.from_file(str(tokenizer_dir / BYTE_LEVEL_TOKENIZER))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=str(tokenizer_dir / PIECE_TOKENIZER)
    )


@cache
def plainly_aligned(text):
    a_encoding = tokenizers()[0].encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizers()[1].encode(text or "")
    a_ids = a_encoding.ids
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in a_encoding.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if piece.startswith("<0x")
            else piece.replace("▁", " ").encode()
        )
        for piece in tokenizers()[1].id_to_piece(b_ids)
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return Plain([], [], [], [])
    a_offsets, b_offsets = (
        [0, *accumulate(map(len, side))] for side in (a_bytes, b_bytes)
    )
    group_bounds = [
        (bisect_left(a_offsets, offset), bisect_left(b_offsets, offset))
        for offset in sorted({*a_offsets} & {*b_offsets})
    ]
    links = [
        (i, j)
        for i, (start, end) in enumerate(pairwise(a_offsets))
        for j in range(bisect_right(b_offsets, start) - 1, bisect_left(b_offsets, end))
    ]
    return Plain(
        a_ids,
        b_ids,
        [(a_ids[i:k], b_ids[j:m]) for (i, j), (k, m) in pairwise(group_bounds)],
        links,
    )


def reference_summaries(docs):
    alignments = [(doc_id, plainly_aligned(text)) for doc_id, text in docs]
    counts = Counter(pair for _, alignment in alignments for pair in alignment.pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *map(len, alignment),
            sum(counts[pair] == max_counts[pair[1]] for pair in alignment.pairs),
            sum(counts[pair] for pair in alignment.pairs),
            alignment.notation,
        )
        for doc_id, alignment in alignments
    ]


def generate_edge_case_docs():
    rng = Random(0)
    fragments = [" "] * 10 + [
        "it",
        "'s",
        "A",
        "à",
        "12",
        "!",
        "😀",
        "中",
        "\0",
        "﻿",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    fragments += [".", "\n", "\r\n", "\t", "\xa0", "　", "word", "ﬁ", "�"] * 2
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 25)))
        for doc_id in range(600)
    ]
    return [
        *docs,
        (600, "a space mark ▁ comes back as a space"),
        (601, generate_prose(0, 130_000)),
        *EDGE_CASE_DOCS,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, NEXT_A, NEXT_B, CUT]), max_size=30), max_size=5
    ),
    st.integers(1, 40),
)
def test_links_match_overlapping_tokens_for_any_lane_size(texts, lane_tokens):
    boundary_flags = [flag for text in texts if text for flag in [*text[:-1], CUT]]
    a_offsets, b_offsets = (
        [0, *(offset for offset, flag in enumerate(boundary_flags, 1) if flag & side)]
        for side in (NEXT_A, NEXT_B)
    )
    doc_bounds = [
        a_offsets.index(offset) for offset in [0, *accumulate(map(len, texts))]
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lockstep, "LANE_TOKENS", lane_tokens)
        steps = merge_token_boundaries(
            np.array(a_offsets), np.array(b_offsets), np.array(doc_bounds)
        )
    assert list(
        zip(
            linked_token_positions(steps, NEXT_A),
            linked_token_positions(steps, NEXT_B),
            steps == CUT,
        )
    ) == [
        (i, j, a_end == b_end)
        for i, (a_start, a_end) in enumerate(pairwise(a_offsets))
        for j, (b_start, b_end) in enumerate(pairwise(b_offsets))
        if a_start < b_end and b_start < a_end
    ]


@pytest.mark.parametrize("n_frequent", [0, 100, 1_000_000])
def test_edge_cases_match_reference_for_any_frequent_pair_limit(
    cluster_like, n_frequent
):
    alignments = materialize(
        align_tokens(documents(cluster_like, generate_edge_case_docs()))
    )
    summaries = link_support(alignments, count_links(alignments), n_frequent)
    columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    expected = reference_summaries(generate_edge_case_docs())
    assert_same_rows(collect_sorted_rows(summaries, *columns), expected)
    assert expected[600] == (600, 0, 0, 0, 0, 0, 0, "")


def test_explode_links_returns_groups_and_positions(spark):
    docs = generate_edge_case_docs()[:80]
    expected = []
    for doc_id, text in docs:
        alignment = plainly_aligned(text)
        group_ids = [
            group_id
            for group_id, (a_ids, _) in enumerate(alignment.groups)
            for _ in a_ids
        ]
        expected += [
            (doc_id, group_ids[i], i, j, alignment.a[i], alignment.b[j])
            for i, j in alignment.links
        ]
    assert (
        collect_sorted_rows(explode_links(align_tokens(documents(spark, docs))))
        == expected
    )


def test_tied_pairs_are_all_marked_best(spark):
    # One tokenizer encodes " 12" and " 13" as single tokens; the other splits them into a space and single digits.
    alignments = materialize(align_tokens(documents(spark, [(1, "12"), (2, "13")])))
    counts = count_links(alignments)
    assert collect_sorted_rows(counts, "count", "is_best") == [(1, True)] * 6
    assert (
        collect_sorted_rows(
            link_support(alignments, counts), "n_links", "n_best", "count_sum"
        )
        == [(3, 3, 3)] * 2
    )


def test_invalid_utf8_produces_no_tokens(spark):
    # The first document is intentionally invalid UTF-8.
    docs = make_df(spark, "doc_id long, text binary", [(1, b"caf\xe9"), (2, b"cafe")])
    assert collect_sorted_rows(
        align_tokens(docs).selectExpr("doc_id", "n_links > 0")
    ) == [(1, False), (2, True)]


def test_empty_input_returns_no_rows(spark):
    alignments = materialize(align_tokens(documents(spark, [])))
    assert (
        collect_sorted_rows(link_support(alignments, count_links(alignments)))
        == collect_sorted_rows(explode_links(alignments))
        == []
    )


def test_sample_dataset_matches_reference(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.001")
    expected = reference_summaries(
        collect_sorted_rows(
            read_table(spark, dataset_dir, "documents"), "doc_id", "text"
        )
    )
    expected_hashed = [
        (*fields, notation and sha256(notation.encode()).hexdigest())
        for *fields, notation in expected
    ]
    assert collect_sorted_rows(token_alignments(spark, dataset_dir)) == expected_hashed
