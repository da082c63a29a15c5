"""Export the seven standard reports as CSV."""

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfwork.operators.concurrent import map_concurrently
from shelfwork.operators.scratch import materialize
from shelfwork.plans.load import load_catalog
from shelfwork.reports import customers, helpfulness, ratings, sellers
from shelfwork.schema import CATALOG_TABLES
from shelfwork.sources.csv_reports import read_csv_records, write_csv
from shelfwork.sources.store import read_tables


def export_reports(
    spark: SparkSession, catalog_folder: str, asin: str, output_folder: str
) -> list[str]:
    """Write ``result_query1.csv`` to ``result_query7.csv`` from a single catalog snapshot and return their paths.

    The first three describe the product ``asin``. The reports are computed concurrently and written in order.
    The first failure is raised, and neither that report nor any later one is written.
    """
    paths = []
    reports = map_concurrently(
        spark,
        lambda build: materialize(build()),
        _report_builders(spark, catalog_folder, asin),
    )
    for report_no, report in enumerate(reports, start=1):
        paths.append(f"{output_folder.rstrip('/')}/result_query{report_no}.csv")
        order_by = (
            ["group_name", "place"] if "group_name" in report.columns else ["place"]
        )
        write_csv(report, order_by, report.drop("place").columns, paths[-1])
    return paths


def dump_to_reports(
    spark: SparkSession,
    dump_path: str,
    asin: str,
    catalog_folder: str,
    output_folder: str,
    **load_options: Any,
) -> list[str]:
    """Run ``load_catalog``, then ``export_reports``. If interrupted between the two, only the export needs a rerun."""
    load_catalog(spark, dump_path, catalog_folder, **load_options)
    return export_reports(spark, catalog_folder, asin, output_folder)


def read_exported_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read exported CSV records as ``(report, row_no, line)`` rows, for inspecting or comparing exports."""
    return read_csv_records(spark, paths).selectExpr(
        "int(regexp_substr(file_name, '[0-9]+')) AS report",
        "bigint(row_no) AS row_no",
        "line",
    )


def _report_builders(
    spark: SparkSession, catalog_folder: str, asin: str
) -> list[Callable[[], DataFrame]]:
    product, review, category, product_category, product_similar = read_tables(
        spark, catalog_folder, *CATALOG_TABLES
    )
    return [
        partial(ratings.best_and_worst_reviews, review, asin),
        partial(sellers.better_selling_similar, product, product_similar, asin),
        partial(ratings.rating_trend, review, asin),
        partial(sellers.top_sellers_by_group, product),
        partial(helpfulness.most_helpful_products, review, product),
        partial(
            helpfulness.most_helpful_categories, review, product_category, category
        ),
        partial(customers.top_reviewers_by_group, review, product),
    ]
