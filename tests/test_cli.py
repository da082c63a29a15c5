from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from shelfwork.cli import main
from shelfwork.sources.store import Store
from tests.sample_dump import (
    PLAYER,
    RECORDS,
    RIVERS,
    EXPECTED_TABLES,
    record,
    write_dump,
)
from tests.support import make_df, collect_sorted_rows, write_tables

NOW = datetime(2025, 1, 1)


@pytest.fixture
def catalog(spark, tmp_path) -> str:
    return write_tables(tmp_path / "catalog", **EXPECTED_TABLES)


def test_run_loads_dump_and_writes_reports(spark, tmp_path):
    dump_dir = write_dump(tmp_path / "dump", {"dump.txt": RECORDS})
    output_dirs = [str(tmp_path / "catalog"), str(tmp_path / "out")]
    assert (
        main(
            ["run", dump_dir, *output_dirs, "--asin", RIVERS, "--parent-scope", "path"]
        )
        == 0
    )
    assert "Books,3.25\n" in (tmp_path / "out" / "result_query6.csv").read_text()


def test_rejected_load_fails_and_writes_no_reports(spark, tmp_path, capsys):
    # The record is intentionally invalid.
    dump_dir = write_dump(tmp_path / "dump", {"dump.txt": record("A", "similar: 1 A")})
    assert (
        main(["run", dump_dir, str(tmp_path / "catalog"), str(tmp_path / "out")]) == 1
    )
    assert "self_similar" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["dump"]


def test_check_fails_on_constraint_violation(spark, tmp_path, capsys):
    assert (
        main(
            [
                "check",
                write_tables(
                    tmp_path,
                    **EXPECTED_TABLES | {"product_similar": [(RIVERS, "gone")]},
                ),
            ]
        )
        == 1
    )
    assert capsys.readouterr().out.splitlines() == [
        "product_similar.similar_asin breaks foreign_key in 1 rows",
        "1 of 23 constraints are broken",
    ]


def test_missing_or_empty_dump_dir_does_not_truncate_catalog(
    spark, catalog, tmp_path, capsys
):
    assert main(["load", str(tmp_path / "dump"), catalog]) == 1
    assert capsys.readouterr().err.startswith("not found:")
    assert main(["load", write_dump(tmp_path / "dump", {}), catalog]) == 1
    assert (
        collect_sorted_rows(Store.open(spark, catalog)["product"])
        == EXPECTED_TABLES["product"]
    )


def test_query_reflects_committed_delete(spark, catalog, tmp_path):
    requests_dir = write_tables(tmp_path / "requests", removal_request=[(1, PLAYER)])
    assert main(["delete", "products", requests_dir, catalog]) == 0
    assert (
        main(
            [
                "query",
                "better_selling_similar",
                catalog,
                "--asin",
                RIVERS,
                "--save",
                str(tmp_path / "rows"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rows")), "place", "sales_rank"
    ) == [(1, 0)]


def test_stream_processes_all_available_input(spark, catalog, tmp_path):
    write_tables(
        tmp_path / "inbox" / "review_feed",
        review_feed=[(1, NOW, NOW, 9, RIVERS, "C1", date(2025, 1, 1))],
    )
    assert (
        main(
            [
                "stream",
                "top-reviewers",
                str(tmp_path / "inbox"),
                catalog,
                str(tmp_path / "live"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "show",
                "top_reviewers",
                str(tmp_path / "live"),
                "--save",
                str(tmp_path / "rows"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "rows"))) == [
        ("Book", 1, "C1", 1)
    ]
    assert main(["show", "no_such_table", str(tmp_path / "live")]) == 1


def test_running_stream_picks_up_product_committed_after_start(
    spark, catalog, tmp_path, monkeypatch
):
    def feed_two_batches(query):
        for batch_number in (1, 2):
            event = (
                batch_number,
                NOW,
                NOW,
                batch_number,
                "NEW",
                "C1",
                date(2025, 1, 1),
            )
            staging_dir = write_tables(
                tmp_path / f"staged{batch_number}", review_feed=[event]
            )
            Path(staging_dir, "review_feed.parquet").rename(
                input_dir / f"{batch_number}.parquet"
            )
            query.processAllAvailable()
            Store.open(spark, catalog).stage(
                {"product": make_df(spark, "product", [(9, "NEW", "New", "Book")])}
            ).commit()
        query.stop()

    input_dir = tmp_path / "inbox" / "review_feed"
    output_dir = str(tmp_path / "live")
    input_dir.mkdir(parents=True)
    monkeypatch.setattr(StreamingQuery, "awaitTermination", feed_two_batches)
    assert (
        main(
            [
                "stream",
                "review-intake",
                str(input_dir.parent),
                catalog,
                output_dir,
                "--every",
                "1 second",
            ]
        )
        == 0
    )
    store = Store.open(spark, output_dir)
    assert collect_sorted_rows(store["quarantine"], "event_id") == [
        (1,)
    ] and collect_sorted_rows(store["accepted"], "event_id") == [(2,)]


def test_unload_reports_rejected_rows(spark, tmp_path, capsys):
    catalog = write_tables(
        tmp_path / "catalog",
        **EXPECTED_TABLES | {"product_similar": [(RIVERS, "gone")]},
    )
    assert main(["unload", catalog, str(tmp_path / "export")]) == 0
    message, dump_dir = capsys.readouterr().out.splitlines()
    assert message == "left out 1 rows of product_similar: no_target" and list(
        Path(dump_dir).glob("*.txt")
    )
