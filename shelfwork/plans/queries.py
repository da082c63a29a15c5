"""Dry runs of the exports and the merge against a catalog folder, writing their output to the scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.operators.scratch import scratch_path
from shelfwork.plans import deliveries, dump_export, export
from shelfwork.reports.queries import DEFAULT_ASIN
from shelfwork.sources.dump_files import dump_from_table
from shelfwork.sources.store import create_temporary_branch


def export_reports(
    spark: SparkSession, folder: str, asin: str = DEFAULT_ASIN
) -> DataFrame:
    """Export the seven CSV reports and read their lines back from the output files."""
    return export.read_exported_lines(
        spark,
        export.export_reports(spark, folder, asin, scratch_path(spark, "reports")),
    )


def export_catalog_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Export the catalog as a dump and read the lines of each product record back from the output files."""
    exported = dump_export.export_dump(spark, folder, scratch_path(spark, "dump"))
    return dump_export.read_record_lines(spark, exported.folder)


def merge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's ``delivery_line`` table into a temporary catalog branch and return the inserted rows."""
    store = create_temporary_branch(spark, folder)
    return deliveries.list_inserted_rows(
        deliveries.merge_deliveries(store, dump_from_table(store["delivery_line"]))
    )
