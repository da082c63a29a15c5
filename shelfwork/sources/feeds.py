"""Batch and streaming readers for the review and product feeds, which arrive as Parquet files in landing folders."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.schema import SCHEMAS


def read_feed(spark: SparkSession, folder: str, feed_name: str) -> DataFrame:
    """Read the ``review_feed``, ``product_feed`` or ``removal_request`` rows currently in ``folder``."""
    return spark.read.schema(SCHEMAS[feed_name]).parquet(folder)


def stream_feed(
    spark: SparkSession, folder: str, feed_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``review_feed`` or ``product_feed`` events, oldest files first."""
    return (
        spark.readStream.schema(SCHEMAS[feed_name])
        .options(**file_stream_options(files_per_batch))
        .parquet(folder)
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Build file stream options. The default ``maxFileAge`` would skip files moved in with an old timestamp."""
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    )
