import shutil

import pytest

from shelfwork.sources.store import Store
from tests.support import make_df, collect_sorted_rows, write_tables


def test_staged_tables_are_published_atomically_on_commit(spark, tmp_path):
    initial_store = (
        Store.open(spark, str(tmp_path))
        .stage({"a": spark.range(1), "b": spark.range(1)})
        .commit()
    )
    staged_store = initial_store.stage(
        {"a": spark.range(5, 6)}, appended={"b": spark.range(7, 8)}
    ).noting(run=2)
    assert Store.open(spark, str(tmp_path)) == initial_store

    staged_store.commit()
    latest_store = Store.open(spark, str(tmp_path))
    assert (
        collect_sorted_rows(latest_store["a"]),
        collect_sorted_rows(latest_store["b"]),
        latest_store.notes,
    ) == ([(5,)], [(0,), (7,)], {"run": 2})
    assert collect_sorted_rows(initial_store["a"]) == [(0,)]
    assert latest_store.superseded_paths() == initial_store.paths("a")


def test_conflicting_commit_fails(spark, tmp_path):
    store = Store.open(spark, str(tmp_path))
    store.noting(job="first").commit()
    with pytest.raises(FileExistsError):
        store.noting(job="second").commit()
    assert Store.open(spark, str(tmp_path)).notes == {"job": "first"}


def test_branch_does_not_modify_source_store(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source", product_similar=[("a", "b")], category=[(1, "Top")]
    )
    appended = {"product_similar": make_df(spark, "product_similar", [("c", "d")])}
    Store.open(spark, source_dir).branch(str(tmp_path / "branch")).stage(
        appended=appended
    ).commit()

    branch = Store.open(spark, str(tmp_path / "branch"))
    assert collect_sorted_rows(branch["product_similar"]) == [("a", "b"), ("c", "d")]
    assert collect_sorted_rows(branch["category"]) == [(1, "Top", None)]
    assert {path.name for path in (tmp_path / "source").iterdir()} == {
        "product_similar.parquet",
        "category.parquet",
    }


def test_copied_store_reads_from_new_location(spark, tmp_path):
    source_dir = write_tables(tmp_path / "here", product_similar=[("a", "b")])
    appended = {"product_similar": make_df(spark, "product_similar", [("c", "d")])}
    Store.open(spark, source_dir).stage(appended=appended).commit()
    shutil.copytree(source_dir, tmp_path / "there")

    copied_df = Store.open(spark, str(tmp_path / "there"))["product_similar"]
    assert collect_sorted_rows(copied_df) == [("a", "b"), ("c", "d")]
    assert all("/there/" in path for path in copied_df.inputFiles())
