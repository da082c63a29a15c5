from dataclasses import replace
from datetime import date
from pathlib import Path

from shelfwork.plans import dump_export
from shelfwork.plans.dump_export import export_dump, read_record_lines
from shelfwork.plans.load import load_catalog
from shelfwork.plans.sql import EXPORT_CATALOG_DUMP
from shelfwork.schema import CATALOG_TABLES
from shelfwork.sources.dump_files import EXPORTED_DUMP
from tests.sample_dump import RIVERS, EXPECTED_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    track_shuffle_write_bytes,
    partition_sizes,
    collect_sorted_rows,
    track_input_rows,
    settings,
    stop_at_commit,
    write_tables,
)

DAY = date(2021, 3, 9)

# Edge-case rows that round-trip unchanged, followed by rows that cannot, mapped to their rejection reason.
EXPORTABLE_ROWS = {
    "product": [
        (-1, "Id:", "", "", 2**31 - 1),
        (6, "é" * 20, "a\x85b\x0c\0 | discontinued product", "g" * 50, None),
    ],
    "review": [
        (review_id, "Id:", "rating:", date(999, 1, 1), -1, 0, 2**31 - 1)
        for review_id in (7, 8)
    ],
    "category": [(2**31 - 1, "Top [10] of[2020]", None)],
    "product_category": [("Id:", 2**31 - 1)],
    "product_similar": [("Id:", "é" * 20), ("Id:", RIVERS)],
}
REJECTED_ROWS = {
    "product": {
        (10, "two words", "T", "Book", 1): "bad_asin",
        (11, "", "T", "Book", 1): "bad_asin",
        (12, "x" * 21, "T", "Book", 1): "bad_asin",
        (13, "euro", "€", "Book", 1): "bad_title",
        (14, "lines", "a\nId: 5", "Book", 1): "bad_title",
        (15, "padded", "T\xa0", "Book", 1): "bad_title",
        (16, "wide", "T", "g" * 51, 1): "bad_group",
        (17, "minus", "T", "Book", -1): "bad_rank",
    },
    "review": {
        (10, RIVERS, None, DAY, 1, 1, 1): "bad_customer",
        (11, RIVERS, "C\n", DAY, 1, 1, 1): "bad_customer",
        (12, RIVERS, "C", DAY, 1, None, 1): "no_number",
        (13, "euro", "C", DAY, 1, 1, 1): "no_product",
        (14, None, "C", DAY, 1, 1, 1): "no_product",
    },
    "product_category": {
        (RIVERS, 21): "bad_category_name",
        (RIVERS, 22): "bad_category_name",
        (RIVERS, 2**31): "bad_category_id",
        (RIVERS, 23): "no_path",
        (RIVERS, 99): "no_path",
        ("euro", 1): "no_product",
    },
    "product_similar": {
        (RIVERS, RIVERS): "self_similar",
        (RIVERS, "euro"): "no_target",
        ("euro", RIVERS): "no_product",
    },
}
UNEXPORTABLE_CATEGORIES = [
    (20, "A|B", None),
    (21, "Below", 20),
    (22, "", 1),
    (2**31, "Wide", 1),
    (23, "Loop", 23),
]


def test_export_round_trips_valid_rows_and_quarantines_invalid_rows(
    cluster_like, tmp_path
):
    valid_tables = {
        name: EXPECTED_TABLES[name] + EXPORTABLE_ROWS[name] for name in CATALOG_TABLES
    }
    input_tables = {
        name: [*rows, *REJECTED_ROWS.get(name, UNEXPORTABLE_CATEGORIES)]
        for name, rows in valid_tables.items()
    }
    catalog = write_tables(tmp_path / "catalog", **input_tables)
    output_dir = str(tmp_path / "export")
    exported = export_dump(cluster_like, catalog, output_dir)
    for name, expected_reasons in REJECTED_ROWS.items():
        actual_reasons = {
            row[:2]: row[-1]
            for row in collect_sorted_rows(exported[f"{name}_quarantine"])
        }
        assert actual_reasons == {
            row[:2]: reason for row, reason in expected_reasons.items()
        }
    assert_matches_sql(
        read_record_lines(cluster_like, output_dir), catalog, EXPORT_CATALOG_DUMP
    )

    loaded = load_catalog(
        cluster_like, output_dir, str(tmp_path / "copy"), parent_scope="path"
    )
    for name, rows in valid_tables.items():
        preserved_cols = {"product": slice(1, 5), "review": slice(1, None)}.get(
            name, slice(None)
        )
        assert_same_rows(
            [row[preserved_cols] for row in collect_sorted_rows(loaded[name])],
            [row[preserved_cols] for row in rows],
        )

    files = [
        path.read_bytes().split(b"\nId: ")
        for path in sorted(Path(*exported.paths(EXPORTED_DUMP)).glob("*.txt"))
    ]
    assert len(files) > 1 and not any(preamble for preamble, *_ in files)
    assert [int(record.split()[0]) for _, *records in files for record in records] == [
        -1,
        1,
        2,
        3,
        5,
        6,
    ]


def test_export_replaces_previous_dump_atomically(spark, tmp_path):
    output_dir = str(tmp_path / "export")
    empty_catalog = write_tables(
        tmp_path / "empty", **dict.fromkeys(CATALOG_TABLES, [])
    )
    first_export = export_dump(
        spark, write_tables(tmp_path / "catalog", **EXPECTED_TABLES), output_dir
    )
    with stop_at_commit():
        export_dump(spark, empty_catalog, output_dir)
    assert collect_sorted_rows(
        read_record_lines(spark, output_dir).filter("product_id = 3"), "line_no", "line"
    ) == list(
        enumerate(
            [
                "Id: 3",
                "ASIN: 0000000003",
                "title: Inédit",
                "group: Music",
                "salesrank:",
                "similar: 0",
            ],
            1,
        )
    )
    assert set(first_export.paths(EXPORTED_DUMP)) < set(
        export_dump(spark, empty_catalog, output_dir).superseded_paths()
    )
    assert collect_sorted_rows(read_record_lines(spark, output_dir)) == []


def test_reads_records_across_splits_and_shuffles_only_long_records(
    cluster_like, tmp_path, monkeypatch
):
    tables = dict.fromkeys(CATALOG_TABLES, []) | {
        "product": [(n, f"A{n}", "é" * (n % 7), "Book", n) for n in range(400)],
        "review": [
            (n, f"A{n % 300 if n < 900 else 77}", f"C{n}", DAY, 5, 1, 0)
            for n in range(2400)
        ],
    }
    catalog = write_tables(tmp_path / "catalog", **tables)
    output_dir = str(tmp_path / "export")
    exported = export_dump(cluster_like, catalog, output_dir)

    def measure_shuffle_bytes(path: str) -> int:
        with settings(cluster_like, {"spark.sql.files.maxPartitionBytes": "5000"}):
            lines_df = read_record_lines(cluster_like, path)
            with track_shuffle_write_bytes(cluster_like) as shuffle_bytes:
                assert_matches_sql(lines_df, catalog, EXPORT_CATALOG_DUMP)
        return sum(shuffle_bytes)

    assert measure_shuffle_bytes(output_dir) == 0
    monkeypatch.setattr(dump_export, "LONG_RECORD_LINES", 100)
    assert (
        0
        < measure_shuffle_bytes(output_dir)
        < measure_shuffle_bytes(*exported.paths(EXPORTED_DUMP))
    )


def test_export_limits_scans_and_spreads_skewed_key_across_partitions(
    cluster_like, tmp_path, monkeypatch
):
    original_spread_join = dump_export.spread_join
    joined_dfs = {}

    def spread_join_spy(*args, by, **kwargs):
        joined_dfs[by] = original_spread_join(*args, by=by, **kwargs)
        return joined_dfs[by]

    monkeypatch.setattr(dump_export, "spread_join", spread_join_spy)
    review_rows = [
        (n, f"A{n % 5000 if n % 2 else 0}", f"C{n}", DAY, 5, 1, 0)
        for n in range(80_000)
    ]
    product_rows = [(n, f"A{n}", "T", "Book", n) for n in range(5000)]
    tables = dict.fromkeys(CATALOG_TABLES, []) | {
        "product": product_rows,
        "review": review_rows,
    }
    catalog = write_tables(tmp_path / "catalog", **tables)
    output_dir = str(tmp_path / "export")
    with settings(
        cluster_like, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ), track_input_rows(cluster_like) as rows_read:
        exported = export_dump(cluster_like, catalog, output_dir)
    assert sum(rows_read) < 4 * len(review_rows)
    assert max(partition_sizes(joined_dfs["review_id"])) < len(review_rows) / 4

    with track_input_rows(cluster_like) as rows_read:
        assert read_record_lines(cluster_like, output_dir).count() == 6 * len(
            product_rows
        ) + len(review_rows)
    assert sum(rows_read) == len(product_rows)

    # Without record length metadata in the commit, the reader has to scan the files for long records.
    replace(exported, notes={}).commit()
    with track_input_rows(cluster_like) as rows_read:
        read_record_lines(cluster_like, output_dir)
    assert sum(rows_read) > len(review_rows)


def test_export_handles_null_and_duplicate_rows(spark, tmp_path):
    catalog = write_tables(
        tmp_path / "catalog",
        product=[
            *2 * [(1, "a", "T", "G")],
            (2, "b", "T", "G"),
            (None, "c", "T", "G"),
            (4, None, "T", "G"),
        ],
        review=[
            (n, asin, "C", DAY, 5, 1, 0)
            for n, asin in [(1, "a"), (2, "c"), (2, "c"), (3, None), (4, "w")]
        ],
        category=[(1, "Top", None)],
        product_category=[("a", 1), ("a", 1), ("a", None), (None, 1), ("x", 1)],
        product_similar=[*map(tuple, "ab ab ay zb".split()), ("a", None), (None, "b")],
    )
    exported = export_dump(spark, catalog, str(tmp_path / "export"))
    fields = ["title: T", "group: G", "salesrank:"]
    header_a = ["Id: 1", "ASIN: a", *fields, "similar: 1 b"]
    header_b = ["Id: 2", "ASIN: b", *fields, "similar: 0"]
    detail_lines = [
        "|Top[1]",
        *2 * ["2021-3-9 customer: C rating: 5 votes: 1 helpful: 0"],
    ]
    expected_records = [(1, header_a), (1, header_a + detail_lines), (2, header_b)]
    assert_same_rows(
        collect_sorted_rows(read_record_lines(spark, exported.folder)),
        [
            (product_id, *line)
            for product_id, lines in expected_records
            for line in enumerate(lines, 1)
        ],
    )
    expected_quarantine = {
        "product": [("c", "no_id"), (None, "bad_asin")],
        "review": [(asin, "no_product") for asin in ("c", "c", None, "w")],
        "product_category": [
            ("a", "no_path"),
            (None, "no_product"),
            ("x", "no_product"),
        ],
        "product_similar": [
            *2 * [("a", "no_target")],
            ("z", "no_product"),
            (None, "no_product"),
        ],
    }
    for name, reasons in expected_quarantine.items():
        assert_same_rows(
            collect_sorted_rows(exported[f"{name}_quarantine"], "asin", "reason"),
            reasons,
        )
