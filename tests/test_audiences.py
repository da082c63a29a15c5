import pytest

from shelfwork.audiences import overlap, pairs, queries, sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    track_input_rows,
    write_tables,
)


def reviews(asin_customer_pairs) -> list[tuple]:
    return [
        (review_id, asin, customer)
        for review_id, (asin, customer) in enumerate(asin_customer_pairs)
    ]


def test_edge_evidence_limits_review_scans(cluster_like, tmp_path):
    review_rows = reviews((f"A{n % 101}", f"C{n // 3}") for n in range(30_000))
    catalog = write_tables(
        tmp_path,
        product=[(n, f"A{n}", "T", f"G{n % 2}") for n in range(101)],
        product_similar=[
            (f"A{n}", f"A{n + offset}") for n in range(101) for offset in (-1, 1, 5)
        ],
        product_category=[(f"A{n}", n // 4) for n in range(101)],
        review=review_rows,
    )
    with track_input_rows(cluster_like) as rows_read:
        assert_matches_sql(
            queries.similar_edge_evidence(cluster_like, catalog),
            catalog,
            sql.SIMILAR_EDGE_EVIDENCE,
        )
    assert sum(rows_read) < 5.5 * len(review_rows)


def test_edge_evidence_handles_null_duplicate_and_orphan_rows(cluster_like, tmp_path):
    catalog = write_tables(
        tmp_path,
        product=[
            (1, "a", "T", "Book"),
            (2, "b", "T", "Book"),
            (3, "c", "T", None),
            *2 * [(4, "d", "T", "DVD")],
        ],
        product_similar=[
            *map(tuple, "ab ba ba ca bd aa ax".split()),
            ("a", None),
            (None, "b"),
        ],
        product_category=[
            ("a", 1),
            ("a", 1),
            ("b", 1),
            ("a", None),
            ("c", None),
            (None, 1),
        ],
        review=reviews(
            [
                *map(tuple, "au au bu av bv cv cw".split()),
                ("a", None),
                ("b", None),
                (None, "w"),
            ]
        ),
    )
    assert_same_rows(
        collect_sorted_rows(queries.similar_edge_evidence(cluster_like, catalog)),
        [
            ("a", "b", True, True, 1, 2),
            *2 * [("b", "a", True, True, 1, 2)],
            ("c", "a", False, None, 1, 1),
            *2 * [("b", "d", False, False, 0, 0)],
        ],
    )


def test_category_ids_do_not_collide_with_encoded_customer_ids(cluster_like, tmp_path):
    catalog = write_tables(
        tmp_path,
        product=[(1, "a", "T", "Book"), (2, "b", "T", "Book")],
        product_similar=[("a", "b")],
        product_category=[("a", category_id) for category_id in range(-5, 5)],
        review=reviews([("b", "u"), ("c", "u")]),
    )
    assert collect_sorted_rows(
        queries.similar_edge_evidence(cluster_like, catalog)
    ) == [("a", "b", False, True, 0, 0)]


def test_edge_evidence_handles_empty_tables(cluster_like, tmp_path):
    catalog = write_tables(
        tmp_path, product=[], product_similar=[], product_category=[], review=[]
    )
    assert (
        collect_sorted_rows(queries.similar_edge_evidence(cluster_like, catalog)) == []
    )


def test_co_reviewed_products_limits_review_scans(cluster_like, tmp_path):
    review_rows = reviews((f"A{n % 101}", f"C{n // 3}") for n in range(30_000))
    catalog = write_tables(tmp_path, review=review_rows)
    with track_input_rows(cluster_like) as rows_read:
        assert_matches_sql(
            queries.co_reviewed_products(cluster_like, catalog),
            catalog,
            sql.CO_REVIEWED_PRODUCTS,
        )
    assert sum(rows_read) < 7.5 * len(review_rows)


@pytest.mark.parametrize(("tile_side", "is_tiled"), [(3, True), (4, False)])
def test_pairs_are_tiled_when_group_exceeds_tile_size(
    spark, monkeypatch, tile_side, is_tiled
):
    original_meeting, columns = overlap.meeting, []

    def meeting_spy(*args):
        joined_df = original_meeting(*args)
        columns.extend(joined_df.columns)
        return joined_df

    monkeypatch.setattr(overlap, "TILE_SIDE", tile_side)
    monkeypatch.setattr(overlap, "meeting", meeting_spy)
    review_df = make_df(
        spark,
        "review",
        reviews((asin, customer) for asin in "abcd" for customer in "uvw"),
    )
    assert collect_sorted_rows(
        pairs.co_reviewed_products(review_df), "n_shared", "affinity"
    ) == 6 * [(3, 1.0)]
    assert ("tile_a" in columns) == is_tiled


def test_co_reviewed_products_handles_nulls_duplicates_and_empty_input(cluster_like):
    non_null_pairs = map(tuple, "au au bu av bv cv aw cx".split())
    review_df = make_df(
        cluster_like,
        "review",
        reviews([*non_null_pairs, ("a", None), ("c", None), (None, "u"), (None, None)]),
    )
    assert collect_sorted_rows(pairs.co_reviewed_products(review_df)) == [
        ("a", "b", 2, 1.5)
    ]
    assert (
        collect_sorted_rows(
            pairs.co_reviewed_products(review_df.filter("customer_id = 'w'"))
        )
        == []
    )
    assert (
        collect_sorted_rows(
            pairs.co_reviewed_products(make_df(cluster_like, "review", []))
        )
        == []
    )
