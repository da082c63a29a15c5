import random
from itertools import accumulate
from pathlib import Path
from time import monotonic, sleep
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, expr, row_number

from shelfwork.operators.asof import with_next_event
from shelfwork.operators.hierarchy import build_ancestor_paths, find_roots
from shelfwork.operators.joins import (
    N_ROWS,
    repartition_with_salt,
    repeated_join,
    spread_join,
    two_sided_salted_join,
)
from shelfwork.operators.numbering import (
    assign_range_blocks,
    number_rows,
    running_counts,
    running_totals,
)
from shelfwork.operators.ranking import top_k, top_k_per_group
from shelfwork.operators.scratch import (
    freeing_shuffles,
    materialize,
    scratch_path,
    scratch_scope,
)
from tests.support import make_df, partition_sizes, collect_sorted_rows


@pytest.fixture
def skewed(cluster_like):
    """Return 3000 rows with skewed keys: half are 0 and a sixth are null."""
    return cluster_like.range(3000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id END AS key"
    )


def get_storage_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(0, 3000, 5).selectExpr("int(id) AS key", "-id AS value")
    joined_df = spread_join(skewed, lookup_df, "key", how, by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    sizes = partition_sizes(joined_df)
    assert max(sizes) < sum(sizes) / 5


def test_salted_join_handles_skew_on_both_sides(skewed):
    right_df = skewed.selectExpr("id AS other_id", "abs(key - 1) AS key")
    joined_df = two_sided_salted_join(
        skewed, right_df, "key", left_by="id", right_by="other_id"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key")
    )
    sizes = partition_sizes(joined_df)
    assert max(sizes) < sum(sizes) / 5


def test_salts_hot_keys_using_precomputed_counts(cluster_like):
    df = cluster_like.range(40_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    counts_df = df.groupBy("key", expr("id % 3")).agg(count("*").alias(N_ROWS))
    keys_df = cluster_like.range(1000).toDF("key")
    joined_df = two_sided_salted_join(
        keys_df, df, "key", left_by="key", right_by="id", right_like=counts_df
    )
    repartitioned_df, _ = repartition_with_salt(df, "key", by="id", keys_like=counts_df)
    for sizes in map(partition_sizes, (joined_df, repartitioned_df)):
        assert sum(sizes) == 40_000 and max(sizes) < 10_000


def test_repeated_join_matches_plain_join(spark, skewed):
    with repeated_join(skewed, "key", by="id") as join:
        for step in (5, 7):
            lookup_df = spark.range(0, 3000, step).toDF("key")
            assert collect_sorted_rows(join(lookup_df)) == collect_sorted_rows(
                skewed.join(lookup_df, "key")
            )


def test_number_rows_matches_row_number_across_partitions(skewed):
    order_by = [expr("id % 7").desc(), "id"]
    expected_df = skewed.select(
        "*",
        row_number().over(Window.partitionBy("key").orderBy(*order_by)),
        count("*").over(Window.partitionBy("key")),
    )
    assert collect_sorted_rows(
        number_rows(skewed, ["key"], order_by, size="size")
    ) == collect_sorted_rows(expected_df)
    assert max(partition_sizes(assign_range_blocks(skewed, "key", *order_by))) < 750


def test_running_counts_accumulate_across_blocks(cluster_like):
    counts_df = running_counts(
        assign_range_blocks(cluster_like.range(500), "id"),
        [],
        rare="id % 200 = 70",
        unknown="id > NULL",
    )
    expected = accumulate(int(n % 200 == 70) for n in range(500))
    assert collect_sorted_rows(counts_df, "id", "rare", "rare_total", "unknown") == [
        (n, c, 3, 0) for n, c in enumerate(expected)
    ]


def test_running_totals_sum_all_preceding_rows(cluster_like):
    df = cluster_like.range(100).selectExpr("id", "id div 7 AS block")
    totals_df = running_totals(df, ["block"], ["id"], earlier="id")
    assert collect_sorted_rows(totals_df, "id", "earlier") == [
        (n, sum(range(n))) for n in range(100)
    ]


@pytest.mark.parametrize("k", [0, 3, 1200])
def test_top_k_handles_zero_small_and_large_k(skewed, k):
    assert collect_sorted_rows(top_k(skewed, ["id"], k), "place", "id") == [
        (n + 1, n) for n in range(k)
    ]
    hot_key_df = top_k_per_group(skewed, ["key"], ["id"], k).filter("key = 0")
    assert collect_sorted_rows(hot_key_df, "place", "id") == [
        (n + 1, 2 * n) for n in range(k)
    ]


def test_forward_asof_join_matches_brute_force_search(cluster_like):
    rng = random.Random(3)
    events = [(rng.choice("aaab"), rng.randint(0, 30), n) for n in range(60)]
    rows = [(n, rng.choice("aaabc"), rng.randint(0, 40)) for n in range(80)]
    matched_df = with_next_event(
        make_df(cluster_like, "id int, key string, at int", rows),
        make_df(cluster_like, "key string, seen int, serial int", events),
        "key",
        "at - 2",
        ["seen", "serial"],
    )
    expected = [
        (
            n,
            min(
                (
                    (event_time, serial)
                    for k, event_time, serial in events
                    if k == key and event_time >= row_time - 2
                ),
                default=(0, None),
            )[1],
        )
        for n, key, row_time in rows
    ]
    assert collect_sorted_rows(matched_df.select("id", "event.serial")) == expected


def test_ancestor_paths_handle_deep_hierarchies_and_cycles(spark):
    chain = [(n, "deep", n - 1) for n in range(150)]
    cycle = [(1000 + n, "ring", 1000 + (n + 1) % 7) for n in range(7)]
    actual = collect_sorted_rows(
        build_ancestor_paths(
            make_df(spark, "category", [*chain, *cycle, (2000, "below the ring", 1005)])
        )
    )
    assert actual == [
        *((n, list(range(n, -1, -1)), True) for n in range(150)),
        *(
            (1000 + n, [1000 + (n + step) % 7 for step in range(7)], False)
            for n in range(7)
        ),
        (2000, [2000, 1005, 1006, 1000, 1001, 1002, 1003, 1004], False),
    ]


def test_find_roots_resolves_long_pointer_chain(spark):
    pointers_df = spark.range(3000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS next"
    )
    assert collect_sorted_rows(find_roots(pointers_df)) == [
        (n, 0, n) for n in range(3000)
    ]


def test_intermediate_tables_are_deleted_when_replaced_or_out_of_scope(spark):
    first_df = materialize(spark.range(3))
    first_dir = get_storage_folder(first_df)
    second_df = materialize(first_df.selectExpr("id + 1 AS id"), replacing=first_df)
    with scratch_scope(spark):
        scoped_dir = get_storage_folder(materialize(spark.range(3)))
    assert not first_dir.exists() and not scoped_dir.exists()
    assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)]


def test_materialize_does_not_delete_input_table(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialize(input_df, replacing=input_df)
    assert input_df.count() == 3


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = Mock(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert scratch_path(session, "table").startswith(f"file:{tmp_path}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "table")


def test_eager_shuffle_cleanup_applies_only_inside_context(spark):
    def list_shuffle_files():
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with freeing_shuffles(spark):
        scoped_df = spark.range(10).repartition(3)
        assert len(scoped_df.collect()) == 10
    deadline = monotonic() + 10
    while list_shuffle_files() - existing_files:
        assert monotonic() < deadline
        sleep(0.1)
    unscoped_df = spark.range(20).repartition(3)
    assert len(unscoped_df.collect()) == 20 and list_shuffle_files() - existing_files
