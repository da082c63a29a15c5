import gzip

import pytest

from shelfwork.ingest import dump as dump_module
from shelfwork.ingest.audits import find_record_faults
from shelfwork.ingest.dump import parse_dump
from shelfwork.ingest.extract import record_index
from shelfwork.ingest.normalize import categories
from shelfwork.maintenance.constraints import RULES, TableRules
from shelfwork.plans.deliveries import load_deliveries, merge_deliveries
from shelfwork.plans.load import LoadRefused, control_totals, load_catalog
from shelfwork.schema import CATALOG_TABLES
from shelfwork.sources import dump_files
from shelfwork.sources.dump_files import read_dump
from shelfwork.sources.store import Store
from tests.sample_dump import (
    PREAMBLE,
    RECORDS,
    RIVERS,
    EXPECTED_TABLES,
    record,
    review_line,
    write_dump,
)
from tests.support import (
    partition_sizes,
    collect_sorted_rows,
    settings,
    stop_at_commit,
    write_tables,
)

# All malformed dump text in this file is intentional.
MALFORMED_RECORD = record(
    "BAD", "  2001-2-30 customer: C9 rating: 5 votes: 1 helpful: 1"
)

DELIVERIES = {
    "1.txt": record("A", "similar: 2 C X", "|Top[1]|Mid[2]", review_line("c1"))
    + record("A", review_line("c2")),
    "2.txt": record("X", review_line("lost")) + MALFORMED_RECORD,
    "3 [late].txt": record("C", "similar: 1 A", "|Renamed[2]|Low[3]", review_line("c3"))
    + record("A", "|Mid[2]"),
    "4.txt": "",
}


def collect_catalog_tables(store: Store) -> dict:
    return {name: collect_sorted_rows(store[name]) for name in CATALOG_TABLES}


def test_loads_records_spanning_input_splits_in_order(
    cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(dump_module, "LINES_PER_STRETCH", 3)
    dump_dir = write_dump(
        tmp_path / "dump", {"dump.txt": (PREAMBLE + RECORDS).replace("\n", "\r\n")}
    )
    # Cache the lines so the tiny split size applies only to the input text, not to every table written from it.
    with settings(cluster_like, {"spark.sql.files.maxPartitionBytes": "61"}):
        lines_df = read_dump(cluster_like, dump_dir).cache()
        assert len(partition_sizes(lines_df)) > 20
    monkeypatch.setattr("shelfwork.plans.load.read_dump_files", lambda *_: lines_df)
    load_catalog(cluster_like, dump_dir, str(tmp_path / "catalog"))
    assert (
        collect_catalog_tables(Store.open(cluster_like, str(tmp_path / "catalog")))
        == EXPECTED_TABLES
    )


def test_parsing_is_independent_of_line_endings_compression_and_file_packing(
    spark, tmp_path
):
    variants = {
        "lf": PREAMBLE + RECORDS,
        "cr": RECORDS.replace("\n", "\r"),
        "unterminated": RECORDS.rstrip("\n"),
    }
    write_dump(tmp_path, variants)
    (tmp_path / "zipped.gz").write_bytes(gzip.compress(RECORDS.encode("latin-1")))
    with settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = collect_sorted_rows(
            record_index(parse_dump(read_dump(spark, str(tmp_path))).records)
        )
    expected_records = [
        (1, "0", "0000000000", 3, True),
        (2, "10", RIVERS, 16, False),
        (3, "20", "0000000002", 9, False),
        (4, "30", "0000000003", 5, False),
        (5, "40", "0000000002", 6, False),
        (6, "50", "0000000004", 7, False),
    ]
    assert actual == [
        (name, *row)
        for name in sorted([*variants, "zipped"])
        for row in expected_records
    ]


def test_read_dump_supports_custom_encoding(spark, tmp_path):
    (tmp_path / "dump.txt").write_text("né\n", encoding="utf-8")
    assert collect_sorted_rows(read_dump(spark, str(tmp_path), "UTF-8"), "line") == [
        ("né",)
    ]
    assert collect_sorted_rows(read_dump(spark, str(tmp_path)), "line") == [("nÃ©",)]


def test_rejects_duplicate_file_names(spark, tmp_path):
    write_dump(tmp_path / "a", {"dump.txt": RECORDS})
    write_dump(tmp_path / "b", {"dump.txt": RECORDS})
    with pytest.raises(ValueError, match="share one"):
        read_dump(spark, f"{tmp_path}/*/dump.txt")


def test_root_categories_have_no_parent_with_path_scope(spark, tmp_path):
    dump = parse_dump(read_dump(spark, write_dump(tmp_path, {"dump.txt": RECORDS})))
    assert set(collect_sorted_rows(categories(dump, "path"))) ^ set(
        EXPECTED_TABLES["category"]
    ) == {(6, "Deals", 5), (6, "Deals", None)}


def test_reports_fault_type_for_each_invalid_record(spark, tmp_path):
    cases = [
        ("Id: 1\nASIN: A\ngroup: Book\n", "missing_field"),
        (record("A", "ASIN:"), "missing_field"),
        (record("A" * 21), "too_long"),
        (record("A", "group: " + "g" * 51), "too_long"),
        (record("A", review_line("c" * 21)), "too_long"),
        (record("A", "salesrank: 2147483648"), "bad_rank"),
        (record("A", "|[9]"), "bad_path"),
        (record("A", "|Top[2147483648]|Leaf[1]"), "bad_path"),
        (record("A", "2001-1-1 customer: C1 rating: 5"), "bad_review"),
        (MALFORMED_RECORD, "bad_review"),
        (record("A", "similar: 1 A"), "self_similar"),
        (
            record(
                "A",
                "similar: 1 A",
                "similar: 0",
                "salesrank: 2147483648",
                "salesrank: 1",
            ),
            None,
        ),
        (record("A", "|[9]", "a discontinued product"), None),
    ]
    dump = parse_dump(
        read_dump(
            spark,
            write_dump(tmp_path, {"dump.txt": "".join(text for text, _ in cases)}),
        )
    )
    expected = [
        (record_no, fault)
        for record_no, (_, fault) in enumerate(cases, start=1)
        if fault
    ]
    assert (
        collect_sorted_rows(find_record_faults(dump), "record_no", "fault") == expected
    )


def test_malformed_record_fails_load_without_publishing(spark, tmp_path):
    dump_dir = write_dump(tmp_path / "dump", {"dump.txt": RECORDS + MALFORMED_RECORD})
    with pytest.raises(LoadRefused, match="'record_no': 7.*bad_review"):
        load_catalog(spark, dump_dir, str(tmp_path / "catalog"))
    totals_df = control_totals(Store.open(spark, str(tmp_path / "catalog")))
    assert collect_sorted_rows(totals_df) == [
        (name, False, 0, 0) for name in sorted(CATALOG_TABLES)
    ]


def test_interrupted_load_preserves_catalog_and_rerun_overwrites_it(spark, tmp_path):
    catalog_dir = write_tables(tmp_path / "catalog", **EXPECTED_TABLES)
    dump_dir = write_dump(
        tmp_path / "dump", {"dump.txt": MALFORMED_RECORD + record("NEW")}
    )
    with stop_at_commit():
        load_catalog(spark, dump_dir, catalog_dir, quarantine=True)
    assert collect_catalog_tables(Store.open(spark, catalog_dir)) == EXPECTED_TABLES

    store = load_catalog(spark, dump_dir, catalog_dir, quarantine=True)
    assert collect_sorted_rows(store["product"], "product_id", "asin") == [(1, "NEW")]
    assert collect_sorted_rows(store["review"]) == []
    assert collect_sorted_rows(store["file_accounts"]) == [
        ("dump.txt", 2, 0, 1, 1, 0, 0)
    ]
    lines = enumerate(MALFORMED_RECORD.splitlines(), start=1)
    assert collect_sorted_rows(store["quarantine"]) == [
        ("dump.txt", 1, ["bad_review"], line_no, line) for line_no, line in lines
    ]


def test_incremental_loads_match_full_load(spark, tmp_path):
    catalog_dir = str(tmp_path / "catalog")
    files = list(DELIVERIES.items())
    load_deliveries(spark, write_dump(tmp_path / "inbox", dict(files[:2])), catalog_dir)
    input_dir = write_dump(tmp_path / "inbox", dict(files[2:]))
    with stop_at_commit():
        load_deliveries(spark, input_dir, catalog_dir)
    store = load_deliveries(spark, input_dir, catalog_dir)

    assert load_deliveries(spark, input_dir, catalog_dir).version == store.version
    assert collect_sorted_rows(store["ledger"]) == [
        ("1.txt", 1, "loaded", 1, 2, 1),
        ("2.txt", 1, "refused", 0, 0, None),
        ("3 [late].txt", 2, "loaded", 1, 1, 3),
        ("4.txt", 2, "loaded", 0, 0, None),
    ]
    assert collect_sorted_rows(store["product_similar"]) == [("A", "C"), ("C", "A")]
    valid_dump_dir = write_dump(
        tmp_path / "loaded", {name: text for name, text in files if name != "2.txt"}
    )
    assert collect_catalog_tables(store) == collect_catalog_tables(
        load_catalog(spark, valid_dump_dir, str(tmp_path / "at once"))
    )


def test_merge_preserves_existing_rows_and_is_idempotent(spark, tmp_path):
    catalog_dir = write_tables(tmp_path / "catalog", **EXPECTED_TABLES)
    text = (
        record(RIVERS, "|Other[1]|New[20]", review_line("c1"), "similar: 1 NEW")
        + MALFORMED_RECORD
        + record("NEW")
    )
    lines_df = read_dump(spark, write_dump(tmp_path / "inbox", {"1.txt": text}))
    with stop_at_commit(after_publishing=True):
        merge_deliveries(Store.open(spark, catalog_dir), lines_df)
    store = merge_deliveries(Store.open(spark, catalog_dir), lines_df)

    merged = collect_catalog_tables(store)
    assert all(
        row in merged[name] for name, rows in EXPECTED_TABLES.items() for row in rows
    )
    assert {
        name: [row[:3] for row in rows if row not in EXPECTED_TABLES[name]]
        for name, rows in merged.items()
    } == {
        "product": [(7, "NEW", "Title")],
        "review": [(7, RIVERS, "c1")],
        "category": [(20, "New", 1)],
        "product_category": [(RIVERS, 20)],
        "product_similar": [(RIVERS, "NEW")],
    }
    assert collect_sorted_rows(store["quarantine"], "record_no") == 5 * [(2,)]


def test_single_gzip_file_is_parsed_in_parallel_with_stable_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dump_files, "FIRST_BLOCK_LINES", 1)
    dump_path = tmp_path / "dump.txt.gz"
    dump_path.write_bytes(gzip.compress((PREAMBLE + RECORDS).encode("latin-1")))
    assert len(partition_sizes(read_dump(spark, str(dump_path)))) > 3
    assert (
        collect_catalog_tables(
            load_catalog(spark, str(dump_path), str(tmp_path / "catalog"))
        )
        == EXPECTED_TABLES
    )


@pytest.mark.parametrize("name", ["_2.txt", ".2.txt"])
def test_load_fails_on_hidden_files_but_ignores_marker_files(spark, tmp_path, name):
    dump_dir = write_dump(
        tmp_path / "dump",
        {"1.txt": record("A"), "_SUCCESS": "", "3.txt._COPYING_": "Id: 1"},
    )
    assert list(dump_files.list_dump_files(spark, dump_dir)) == ["1.txt"]
    with pytest.raises(LoadRefused, match=name):
        load_catalog(
            spark,
            write_dump(tmp_path / "dump", {name: record("B")}),
            str(tmp_path / "catalog"),
        )


def test_incremental_load_with_quarantine_skips_loaded_files(spark, tmp_path):
    dump_dir = write_dump(tmp_path / "dump", {"2.txt": DELIVERIES["2.txt"]})
    catalog_dir = str(tmp_path / "catalog")
    (tmp_path / "dump" / "1.txt.gz").write_bytes(gzip.compress(record("A").encode()))
    load_deliveries(spark, dump_dir, catalog_dir)
    (tmp_path / "dump" / "1.txt.gz").write_bytes(b"reading this would fail")
    store = load_deliveries(spark, dump_dir, catalog_dir, quarantine=True)
    assert collect_sorted_rows(store["product"], "asin") == [("A",), ("X",)]
    assert load_deliveries(spark, dump_dir, catalog_dir, quarantine=True) == store


def test_constraint_violation_prevents_publishing(spark, tmp_path, monkeypatch):
    (tmp_path / "dump.txt").write_text(
        "Id: 1\nASIN: A\n  title: Rivers\n  group: Book\n"
    )
    monkeypatch.setitem(
        RULES, "product", TableRules(primary_key=("asin",), not_null=("sales_rank",))
    )
    with pytest.raises(
        LoadRefused,
        match="'column_name': 'sales_rank', 'rule_name': 'not_null', 'n_violations': 1",
    ):
        load_catalog(spark, str(tmp_path / "dump.txt"), str(tmp_path / "catalog"))
    assert "product" not in Store.open(spark, str(tmp_path / "catalog"))
