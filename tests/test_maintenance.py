from datetime import date, datetime
from pathlib import Path

import pytest

from shelfwork.maintenance import cascades, derived, history, repair, upserts
from shelfwork.maintenance.constraints import check_constraints
from shelfwork.plans.deliveries import load_deliveries
from shelfwork.plans.load import load_catalog
from shelfwork.schema import CATALOG_TABLES
from shelfwork.sources.store import Store
from tests.sample_dump import (
    HANDBOOK,
    PLAYER,
    RIVERS,
    EXPECTED_TABLES,
    UNRANKED,
    record,
    review_line,
    write_dump,
)
from tests.support import (
    make_df,
    collect_sorted_rows,
    get_shuffle_write_rows,
    stop_at_commit,
    write_tables,
)

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)
DAY = date(2025, 1, 1)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.open(spark, write_tables(tmp_path, **EXPECTED_TABLES))


def collect_violations(store: Store) -> list[tuple]:
    return collect_sorted_rows(
        check_constraints({name: store[name] for name in CATALOG_TABLES}).filter(
            "n_violations > 0"
        )
    )


def test_product_delete_cascades_atomically(spark, store):
    requests_df = make_df(
        spark, "removal_request", [(1, HANDBOOK), (2, HANDBOOK), (3, "unknown"), (4,)]
    )
    with stop_at_commit():
        cascades.delete_products(store, requests_df)
    assert Store.open(spark, store.folder) == store

    updated_store = cascades.delete_products(store, requests_df)
    assert collect_sorted_rows(updated_store["deleted_products"]) == [
        (HANDBOOK, 2, 2, 2, 0, 1)
    ]
    for name, rows in EXPECTED_TABLES.items():
        assert collect_sorted_rows(updated_store[name]) == [
            row for row in rows if HANDBOOK not in row
        ]
    assert collect_violations(updated_store) == []


def test_category_delete_cascades_to_subtree(spark, store):
    updated_store = cascades.delete_categories(
        store, make_df(spark, "removal_request", [(1, None, 2), (2, None, 6)])
    )
    assert collect_sorted_rows(updated_store["category"]) == [
        (1, "Books", None),
        (8, "Maps", 1),
    ]
    assert collect_sorted_rows(updated_store["product_category"]) == [(RIVERS, 8)]
    assert collect_sorted_rows(
        updated_store["deleted_categories"].filter("requested"), "category_id"
    ) == [(2,), (6,)]


def test_product_upsert_is_idempotent(spark, store):
    feed_df = make_df(
        spark,
        "product_feed",
        [
            (1, LATE, LATE, RIVERS, "Newest", "Book", None),
            (2, EARLY, LATE, RIVERS, "Arrived late", "Book", 1),
            (3, EARLY, LATE, "b", "Second new", "Toy", 2),
            (4, EARLY, LATE, "a", "First new", "Toy", 3),
            *2 * [(5, LATE, LATE, PLAYER, None, "Toy", 4)],
            (6, LATE, LATE, UNRANKED, "Long group", "g" * 51, 5),
        ],
    )
    updated_store = upserts.upsert_products(store, feed_df)
    assert collect_sorted_rows(updated_store["product"]) == [
        (1, RIVERS, "Newest", "Book", None, 4, 4, 1, 4.0),
        *EXPECTED_TABLES["product"][1:],
        (6, "a", "First new", "Toy", 3, None, None, None, None),
        (7, "b", "Second new", "Toy", 2, None, None, None, None),
    ]
    assert collect_sorted_rows(
        updated_store["product_feed_quarantine"], "event_id", "reason"
    ) == [(5, "missing_field"), (6, "too_long")]
    assert collect_sorted_rows(
        upserts.upsert_products(updated_store, feed_df)["product"]
    ) == collect_sorted_rows(updated_store["product"])


def test_review_upsert_is_idempotent(spark, store):
    feed_df = make_df(
        spark,
        "review_feed",
        [
            (1, EARLY, LATE, 1, PLAYER, "C1", DAY, 1, 1, 1),
            (2, EARLY, LATE, 1, None, None, DAY),
            (3, LATE, LATE, 1, "unknown", "C1", DAY),
            (4, LATE, LATE, 2, RIVERS, "C2", None),
            (5, LATE, LATE, 3, RIVERS, "c" * 21, DAY),
            (6, LATE, LATE, 9, PLAYER, "C9", DAY, 5, 0, 0),
        ],
    )
    updated_store = upserts.upsert_reviews(store, feed_df)
    expected = [
        (1, None, None, DAY, None, None, None),
        *EXPECTED_TABLES["review"][1:],
        (9, PLAYER, "C9", DAY, 5, 0, 0),
    ]
    assert collect_sorted_rows(updated_store["review"]) == expected
    reasons = collect_sorted_rows(
        updated_store["review_feed_quarantine"], "event_id", "reason"
    )
    assert reasons == [(3, "unknown_product"), (4, "no_date"), (5, "too_long")]
    assert (
        collect_sorted_rows(upserts.upsert_reviews(updated_store, feed_df)["review"])
        == expected
    )


def test_review_deduplication_is_idempotent(spark, store):
    duplicate_df = make_df(spark, "review", [(99, *EXPECTED_TABLES["review"][0][1:])])
    deduped_store = derived.collapse_repeated_reviews(
        store.stage(appended={"review": duplicate_df}).commit()
    )
    assert (
        collect_sorted_rows(deduped_store["review"]),
        collect_sorted_rows(deduped_store["review_copies"]),
    ) == (EXPECTED_TABLES["review"], [(1, 2)])
    assert (
        collect_sorted_rows(derived.collapse_repeated_reviews(deduped_store)["review"])
        == EXPECTED_TABLES["review"]
    )


def test_published_reviews_are_partitioned_by_year(store):
    (table_dir,) = derived.publish_reviews_with_product(store).paths(
        "review_with_product"
    )
    assert {path.name for path in Path(table_dir).glob("*=*")} == {
        f"review_year={year}" for year in range(2001, 2005)
    }


def test_late_arriving_similar_product_does_not_restore_deleted_product(
    spark, tmp_path
):
    dump_dir = write_dump(
        tmp_path / "dump",
        {
            "1.txt": "".join(
                record(asin, "similar: 1 X", review_line("c")) for asin in "AB"
            )
        },
    )
    store = derived.publish_reviews_with_product(
        load_catalog(spark, dump_dir, str(tmp_path / "catalog"))
    )
    cascades.delete_products(
        derived.refresh_product_stats(store),
        make_df(spark, "removal_request", [(1, "A")]),
    )
    store = load_deliveries(
        spark, write_dump(tmp_path / "dump", {"2.txt": record("X")}), store.folder
    )

    assert collect_violations(store) == [] and collect_sorted_rows(
        store["product_similar"]
    ) == [("B", "X")]
    assert [
        name
        for name in store.tables
        if any("A" in row for row in collect_sorted_rows(store[name]))
    ] == ["deleted_products"]
    assert Path(*store.paths("review_with_product"), "review_year=2020").is_dir()


def test_stats_refresh_updates_product_table(spark, store):
    reviews_df = make_df(
        spark, "review", [(98, PLAYER, "C1", DAY, 2), (99, PLAYER, "C1", DAY, None)]
    )
    store = derived.refresh_product_stats(store.stage({"review": reviews_df}).commit())
    assert store["product"].dtypes == make_df(spark, "product", []).dtypes
    stats = collect_sorted_rows(
        store["product"].filter("n_reviews > 0"),
        "asin",
        "n_reviews",
        "n_low_reviews",
        "avg_rating",
    )
    assert stats == [(PLAYER, 2, 1, 2.0)]


def test_repair_quarantines_dependent_rows_and_is_idempotent(spark, tmp_path):
    catalog_dir = write_tables(
        tmp_path,
        product=[
            (1, "A", "", "g" * 51),
            (2, "A", "", "Book"),
            (3, "A", "", "Book"),
            (4, "B", "", "g" * 51),
        ],
        category=[
            (1, "Orphan", 99),
            (2, "Below it", 1),
            (3, "Loop", 4),
            (4, "Loop", 3),
        ],
        product_category=[("A", 2), ("A", 3), ("A", 3)],
        product_similar=[("A", "B"), ("X", "X")],
        review=[(1, None, None, DAY), (2, "B", "c" * 21, DAY), (3, "B", "c", DAY)],
    )
    repaired_store = repair.repair_catalog(Store.open(spark, catalog_dir))
    assert collect_sorted_rows(repair.list_quarantined_rows(repaired_store)) == [
        *[
            ("category", "foreign_key", category_id, None, None)
            for category_id in (1, 2)
        ],
        ("product", "max_length", 1, "A", None),
        ("product", "max_length", 4, "B", None),
        ("product", "primary_key", 3, "A", None),
        ("product_category", "foreign_key", 2, "A", None),
        ("product_category", "primary_key", 3, "A", None),
        ("product_similar", "foreign_key", None, "A", "B"),
        ("product_similar", "no_self_edge", None, "X", "X"),
        ("review", "foreign_key", 3, "B", None),
        ("review", "max_length", 2, "B", None),
    ]
    assert (
        collect_violations(repaired_store)
        == collect_sorted_rows(
            repair.list_quarantined_rows(repair.repair_catalog(repaired_store))
        )
        == []
    )


def test_reverting_to_previous_values_creates_new_history_version(spark, store):
    original_values = EXPECTED_TABLES["product"][0][1:5]
    latest_time = datetime(2025, 1, 3)
    events = [
        (1, EARLY, LATE, *original_values),
        (2, LATE, LATE, RIVERS, "Outvoted", "Book", 1),
        (3, LATE, LATE, *original_values[:3], None),
    ]
    feed_df = make_df(
        spark,
        "product_feed",
        [
            *events,
            (4, latest_time, latest_time, *original_values),
            (5, latest_time, latest_time, RIVERS, None, "Book", 1),
        ],
    )
    versions_df = history.publish_product_history(store, feed_df)[
        "product_history"
    ].filter(f"asin = '{RIVERS}'")
    actual = collect_sorted_rows(
        versions_df, "version_no", "sales_rank", "valid_from", "valid_to"
    )
    assert actual == [
        (1, 500, None, LATE),
        (2, None, LATE, latest_time),
        (3, 500, latest_time, None),
    ]


def test_review_upsert_does_not_shuffle_existing_reviews(cluster_like, tmp_path):
    existing_rows = [(n, RIVERS, f"C{n}", DAY, 1) for n in range(20_000)]
    store = Store.open(
        cluster_like,
        write_tables(
            tmp_path, product=EXPECTED_TABLES["product"], review=existing_rows
        ),
    )
    feed_ids = range(19_950, 20_050)
    feed_df = make_df(
        cluster_like,
        "review_feed",
        [(n, EARLY, EARLY, n, RIVERS, "C", DAY, 5) for n in feed_ids],
    )
    prior_stages = get_shuffle_write_rows(cluster_like)
    merged_df = upserts.with_last_action(
        upserts.upsert_reviews(store, feed_df), "review"
    )
    assert collect_sorted_rows(merged_df, "review_id", "rating", "action") == [
        *((n, 1, "kept") for n in range(feed_ids.start)),
        *(
            (n, 5, "updated" if n < len(existing_rows) else "inserted")
            for n in feed_ids
        ),
    ]
    assert (
        sum(
            n_rows
            for stage, n_rows in get_shuffle_write_rows(cluster_like).items()
            if stage not in prior_stages
        )
        < 2000
    )
