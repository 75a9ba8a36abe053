"""Spark session setup and the configuration defaults that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A reading takes about three bytes in Parquet, so the processing cost per byte is far higher than Spark assumes.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.sources.fileCompressionFactor": "4",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let a task write to several month partitions concurrently instead of sorting its rows by month first.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # The default, INT96, has no min/max statistics, which prevents data skipping for time range filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams accept arbitrarily late data, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# These can only be set at session startup. They reduce planning time, which adds up over the steps of a load.
STARTUP_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def _set_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL defaults without overriding existing session settings. None of them affects query results."""
    _set_defaults(spark, SQL_DEFAULTS)
    return spark


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, instead of waiting for garbage collection."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_session(app_name: str = "sonolake") -> SparkSession:
    """Get the active session or create one from the ``spark-submit`` configuration, and apply the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_DEFAULTS)
        .getOrCreate()
    )
    if is_local(spark):
        _set_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return configure(spark)
