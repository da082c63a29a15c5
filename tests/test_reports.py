from datetime import date
from decimal import Decimal

import pytest
from shelfwork.plans.export import export_reports
from shelfwork.reports import customers, helpfulness, queries, sql
from shelfwork.sources.csv_reports import read_csv_records, write_csv
from shelfwork.sources.store import read_tables
from tests.sample_dump import RIVERS, EXPECTED_TABLES
from tests.support import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)

DAY = date(2020, 1, 1)

EXPECTED_CSV = [
    """review_id,asin,customer_id,review_date,rating,votes,helpful
1,000000001X,C1,2001-07-04,5,10,9
2,000000001X,C2,2001-07-04,5,0,0
4,000000001X,C1,2002-11-30,4,3,3
3,000000001X,C3,2001-07-04,2,4,1
3,000000001X,C3,2001-07-04,2,4,1
4,000000001X,C1,2002-11-30,4,3,3
1,000000001X,C1,2001-07-04,5,10,9
2,000000001X,C2,2001-07-04,5,0,0
""",
    "asin,title,sales_rank\n0000000002,The discontinued product handbook,0\n0000000004,Player Id: One,20\n",
    "review_date,running_avg\n2001-07-04,2.00\n2001-07-04,3.50\n2002-11-30,3.66\n",
    """group_name,asin,title,sales_rank
Book,000000001X,"Rivers: A ""Short"", Wet History",500
Video Games,0000000004,Player Id: One,20
""",
    """asin,title,avg_helpful_ratio
0000000002,The discontinued product handbook,0.75
000000001X,"Rivers: A ""Short"", Wet History",0.716666667
""",
    "category,avg_helpful\nRivers,4.00\nGeneral,4.00\nMaps,4.00\nBooks,2.80\nNature,2.50\n",
    "group_name,customer_id,n_reviews\nBook,C1,3\nBook,C2,1\nBook,C3,1\nBook,C4,1\n",
]


def read_output_files(output_dir) -> dict[str, str]:
    return {
        path.name: path.read_text()
        for path in output_dir.iterdir()
        if not path.name.startswith(".")
    }


def test_export_overwrites_previous_output(spark, tmp_path):
    catalog_dir = write_tables(tmp_path / "catalog", **EXPECTED_TABLES)
    output_dir = tmp_path / "out"
    export_reports(spark, catalog_dir, "it's unknown", str(output_dir))
    assert (
        read_output_files(output_dir)["result_query2.csv"] == "asin,title,sales_rank\n"
    )
    export_reports(spark, catalog_dir, RIVERS, str(output_dir))
    assert read_output_files(output_dir) == {
        f"result_query{n}.csv": text for n, text in enumerate(EXPECTED_CSV, start=1)
    }


def test_csv_uses_minimal_quoting_and_no_scientific_notation(spark, tmp_path):
    rows = [
        (1, "#a", 0.0005),
        (2, " b ", 1.0),
        (3, "", None),
        (4, 'c\r\n"d"', 2e9),
        (5, None, 0.0),
        (6, "e\\", 1e-9),
    ]
    path = str(tmp_path / "report.csv")
    write_csv(
        make_df(spark, "n int, text string, ratio double", rows[::-1]),
        ["n"],
        ["text", "ratio"],
        path,
    )
    expected_lines = [
        "text,ratio",
        "#a,0.0005",
        " b ,1.0",
        ",",
        '"c\r\n""d""",2000000000.0',
        ",0.0",
        "e\\,0.000000001",
    ]
    assert collect_sorted_rows(
        read_csv_records(spark, [path]), "row_no", "line"
    ) == list(enumerate(expected_lines))


def test_category_helpfulness_avoids_truncation_error_on_repeating_decimals(spark):
    votes = [
        (asin, helpful)
        for asin, n_helpful in {"A": 1, "B": 1, "C": 7}.items()
        for helpful in (n_helpful, 0, 0)
    ]
    scores_df = helpfulness.category_helpfulness(
        make_df(
            spark,
            "review",
            [
                (n, asin, "c", DAY, 5, 9, helpful)
                for n, (asin, helpful) in enumerate(votes)
            ],
        ),
        make_df(spark, "product_category", [(asin, 1) for asin in "ABC"]),
        make_df(spark, "category", [(1, "Top")]),
    )
    assert collect_sorted_rows(scores_df) == [(1, "Top", 3, Decimal("1.00"))]


@pytest.mark.parametrize("n_pace_setters", [1, 25])
def test_category_ranking_is_independent_of_n_pace_setters(
    spark, data_dir, n_pace_setters
):
    catalog_dir = str(data_dir / "sf0.001")
    tables = read_tables(
        spark, catalog_dir, "category", "product_category", "product", "review"
    )
    result_df = customers.top_reviewers_by_category(
        *tables, n_pace_setters=n_pace_setters
    )
    assert_matches_sql(result_df, catalog_dir, sql.TOP_REVIEWERS_BY_CATEGORY)


def test_top_k_applies_partial_limit_before_shuffle(spark, data_dir):
    assert "10, Partial" in get_physical_plan(
        queries.top_reviewers_by_group(spark, str(data_dir / "sf0.001"))
    )


def make_reviews_and_products(spark, n_reviews: int) -> tuple:
    reviews_df = spark.range(n_reviews).selectExpr(
        "id AS review_id",
        "string(id % 997) AS asin",
        "string(id DIV 2) AS customer_id",
        "add_months(date'2020-01-01', id % 2) AS review_date",
        "5 AS rating",
    )
    return reviews_df, spark.range(997).selectExpr(
        "string(id) AS asin", "'Book' AS group_name"
    )
