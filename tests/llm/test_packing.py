import os
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwork.llm import word_memory
from shelfwork.llm.encoders import Encoder
from shelfwork.llm.packing import assemble_sequences, pack_documents, pack_pieces
from shelfwork.llm.patterns import (
    non_negative_least_squares,
    pack_best_fit,
    plan_layouts,
)
from shelfwork.llm.queries import packing_plan
from shelfwork.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_prose
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def count_sequences(plan, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        plan, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    rng = Random(0)
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    fragments = [" "] * 12 + [
        "it",
        "'s",
        "'",
        "A",
        "à",
        "12",
        "!",
        "😀",
        "中",
        "\0",
        "\u180e",
        "\ufeff",
        "<|endoftext|>",
    ]
    fragments += [".", ",", "\n", "\n", "'ll", "t|", "word"] * 3
    fragments += [char for char in map(chr, range(0x3001)) if char.isspace()]
    for n_texts in (1, 1_500, 1_500):
        texts = ["".join(rng.choices(fragments, k=i % 25)) for i in range(n_texts)]
        ids, offsets = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("n_slots", [1, 7, 10_000])
def test_word_cache_handles_slot_collisions_and_shared_prefixes(monkeypatch, n_slots):
    monkeypatch.setattr(word_memory, "N_SLOTS", n_slots)
    encoder = Encoder(read_tokenizer_definition())
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    shared_prefix_words = [" !" + "\0" * length for length in range(12)] + [
        " 😀" + "😀" * length for length in range(8)
    ]
    shared_prefix_words += [
        " internationalcooperations"[:length] + suffix
        for length in range(20, 27)
        for suffix in ("", "a", "b")
    ]
    for text in [
        generate_prose(0, 500),
        generate_prose(0, 500),
        *(f"{word} end" for word in shared_prefix_words * 2),
    ]:
        assert (
            encoder.encode([text.encode()])[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_non_negative_least_squares_solution_is_optimal():
    rng = np.random.default_rng(0)
    matrix = rng.random((30, 200))
    target = rng.random(30)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[solution > 0]).max() < 1e-6
    )


def test_plan_layouts_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 2 * 10**12
    assert (
        sum(layout.count for layout in plan_layouts(histogram, depth=4))
        <= 3 * 10**12 + 1
    )
    assert sum(layout.count for layout in pack_best_fit([], histogram)) > 3.6 * 10**12


@pytest.mark.parametrize("longest", [3, 100, 512])
def test_layouts_preserve_length_histogram(longest):
    lengths = np.random.default_rng(longest).integers(1, longest + 1, 20_000)
    layouts = plan_layouts(np.bincount(lengths, minlength=513), steps=64)
    packed_counts = Counter()
    for layout in layouts:
        assert (
            sum(length * repeats for length, repeats in layout.runs)
            == 512 - layout.room
            <= 512
        )
        for length, repeats in layout.runs:
            packed_counts[length] += layout.count * repeats
    assert packed_counts == Counter(lengths.tolist())
    assert sum(layout.count for layout in layouts) <= 1.01 * ceil(lengths.sum() / 512)


def test_edge_case_rows_round_trip_through_packing(cluster_like):
    docs = [
        *EDGE_CASE_DOCS,
        (0, generate_prose(0, 20_000)),
        (1, " a" * 63),
        (2, " a" * 64),
        *((3 + n, generate_prose(n, n % 12)) for n in range(200)),
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            chunk = ids[max(end - 64, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    end - len(chunk),
                    len(chunk),
                    chunk.tobytes(),
                    crc32(chunk),
                )
            )
    packed_df = pack_documents(documents(cluster_like, docs), 64)
    plan = packed_df.toArrow()
    assert_same_rows(
        collect_sorted_rows(
            plan, "doc_id", "piece", "start", "length", "ids", "ids_crc32"
        ),
        expected,
    )

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert list(sequences) == list(range(count_sequences(plan, 64)))
    assert all(
        sequences[i][4 * offset :].startswith(ids)
        for i, offset, ids in collect_sorted_rows(plan, "sequence_id", "offset", "ids")
    )


def test_sample_dataset_sequence_count_is_near_lower_bound(spark, data_dir):
    plan = packing_plan(spark, str(data_dir / "sf0.01")).toArrow()
    assert count_sequences(plan, 2048) <= 1.005 * ceil(
        sum(plan["length"].to_pylist()) / 2048
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    packed_df = pack_documents(documents(spark, []))
    assert (
        collect_sorted_rows(packed_df)
        == collect_sorted_rows(assemble_sequences(packed_df))
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_df(spark, "length long", [(9,), (None,), (8,)]), [], 8)
