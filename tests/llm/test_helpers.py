from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwork.llm import components, tallies
from shelfwork.llm.bloom import BlockedBloomFilter
from shelfwork.llm.components import label_components
from shelfwork.llm.tasks import coalesce_batches, stream_groups, slice_batches_by_bytes
from shelfwork.llm.words import flatten_binary_array, split_words
from tests.llm.corpus import tokenize_on_whitespace
from tests.support import make_df, partition_sizes, collect_sorted_rows
from tests.support import settings as spark_settings


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉ \n\x00\xa0", max_size=40), max_size=6))
def test_split_words_matches_regex_without_hash_collisions(texts):
    words = split_words(pa.array([text.encode() for text in texts], pa.binary()))
    expected = [
        word.encode() for text in texts for word in tokenize_on_whitespace(text)
    ]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [
        len(tokenize_on_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(np.unique(words.hashes()))
    )


def test_batch_slicing_does_not_drop_or_split_rows():
    batch = pa.record_batch({"text": [b"x" * size for size in (0, 4, 4, 4, 50, 1)]})
    assert [
        len(chunk) for chunk in slice_batches_by_bytes([batch, batch.slice(0, 0)], 10)
    ] == [4, 1, 1]


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_flatten_binary_array_respects_slice_bounds(kind):
    data, offsets = flatten_binary_array(
        pa.array([b"a", b"bc", b"", b"def", b"g"], kind).slice(1, 3)
    )
    assert (data.tobytes(), offsets.tolist()) == (b"bcdef", [0, 2, 2, 5])


def test_preaggregation_flushes_at_task_limit_without_losing_counts(monkeypatch):
    monkeypatch.setattr(tallies, "COUNTS_PER_TASK", 20)
    values = np.random.default_rng(0).zipf(1.5, (50, 4))
    totals = Counter()
    for keys, counts in tallies.preaggregate_counts(
        (row, np.ones_like(row)) for row in values
    ):
        assert len(keys) < 24
        totals.update(dict(zip(keys.to_pylist(), counts.to_pylist())))
    assert totals == Counter(values.ravel().tolist())


def test_streams_complete_sorted_groups_when_groups_outnumber_tasks(spark):
    def summarize_group(group_id, batches):
        ids = [batch["id"].to_pylist() for batch in coalesce_batches(batches, 200)]
        yield [group_id], [sum(ids, [])], [len(ids) > 1]

    df = spark.range(3_000).selectExpr("int(id % 30) AS group", "-id AS id")
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted_rows(
            stream_groups(
                df,
                "group",
                31,
                ["id"],
                summarize_group,
                "group int, ids array<long>, cut boolean",
            )
        )
    assert actual == [
        (group_id, sorted(range(-group_id, -3_000, -30)), True)
        for group_id in range(30)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matches = collect_sorted_rows(
        BlockedBloomFilter.of(spark.range(5_000), "id").screen(
            spark.range(105_000), "id"
        )
    )
    assert matches[:5_000] == [(key,) for key in range(5_000)]
    assert 0 < len(matches) - 5_000 < 300


@pytest.mark.parametrize("links_per_task", [1_000, 4])
def test_components_are_independent_of_per_task_edge_limit(spark, links_per_task):
    chain = np.random.default_rng(0).permutation(30).tolist()
    edges = make_df(
        spark,
        "src long, dst long",
        [*zip(chain, chain[1:]), (41, 40), (40, 41), (50, 50)],
    )
    assert collect_sorted_rows(label_components(edges, links_per_task)) == [
        *((node, 0) for node in range(1, 30)),
        (41, 40),
    ]


def test_small_graph_is_not_contracted_in_a_single_task(spark):
    edges = spark.range(0, 40, numPartitions=4).selectExpr("id AS src", "id + 1 AS dst")
    with patch.object(
        components, "map_partitions", wraps=components.map_partitions
    ) as map_partitions_spy:
        assert collect_sorted_rows(label_components(edges)) == [
            (node, 0) for node in range(1, 41)
        ]
    assert partition_sizes(map_partitions_spy.call_args.args[0]) == [10] * 4
