"""Track which dump files have been processed for a catalog, so that no file is loaded twice."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwork.sources.store import Store


def find_pending_files(
    store: Store, file_names: Iterable[str], retry_refused: bool = False
) -> list[str]:
    """Return the files that have not been loaded yet, skipping previously rejected ones unless ``retry_refused``."""
    processed = store.get("ledger").filter(
        "status = 'loaded'" if retry_refused else "true"
    )
    new_files = to_files_df(store.spark, file_names).join(
        processed, "file_name", "left_anti"
    )
    return sorted(row.file_name for row in new_files.collect())


def to_files_df(spark: SparkSession, file_names: Iterable[str]) -> DataFrame:
    """Convert file names to a DataFrame with a single ``file_name`` column."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(list(file_names), pa.string())})
    )


def build_entries(
    files: DataFrame, file_stats: DataFrame, run_no: int = 1, last_review_id: int = 0
) -> DataFrame:
    """Build a run's ledger entries from its ``(file_name, status)`` rows and the loaded files' ``file_accounts``."""
    # An unpartitioned window is acceptable here because there is only one row per file.
    review_offset = "sum(n_reviews) OVER (ORDER BY file_name) - n_reviews"
    return (
        files.join(file_stats, "file_name", "left")
        .fillna(0, ["n_products", "n_reviews"])
        .selectExpr(
            "file_name",
            f"{run_no} AS run_no",
            "status",
            "n_products",
            "n_reviews",
            f"if(n_reviews > 0, {review_offset} + {last_review_id} + 1, NULL) AS first_review_id",
        )
    )
