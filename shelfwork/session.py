"""SparkSession setup with defaults tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. Each applies only if the cluster has not already set it.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "shelfwork", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` configuration override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
