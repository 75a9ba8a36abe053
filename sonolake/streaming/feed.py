"""Ingest the live feed: validate messages, upsert them into the store and track each station's status.

Messages may be duplicated, out of order or months late, and a later message may correct an earlier one. The
jobs therefore use no watermark and never drop late data. Instead of per-message streaming state, they keep a
Parquet log partitioned by week and sorted by station, from which each batch reads only the relevant ranges.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sonolake import filesystem, schemas
from sonolake.functions import clock
from sonolake.functions.clock import LOCAL_ZONE
from sonolake.jobs.upserts import upsert_reading_changes
from sonolake.operators.integrity import has_bad_part_of_day, has_null
from sonolake.operators.merges import get_latest_rows
from sonolake.scratch import ScratchDir
from sonolake.sources.store import Store
from sonolake.sources.table import SINGLE_PARTITION, Partitioning, Table, TableSpec
from sonolake.streaming.batches import for_each_batch

MEASUREMENT_COLUMNS = ["station_id", "ts_utc", "db_level"]
READING_KEY = ["station_id", "ts_utc"]
VERSION_COLUMNS = ["received_at", "message_id"]

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

MESSAGES = TableSpec(
    "live_messages",
    "station_id bigint, ts_utc timestamp, db_level decimal(5,2), received_at timestamp, message_id bigint, "
    "batch_id bigint",
    tuple(READING_KEY),
    Partitioning("week_kst", lambda: clock.local_week("ts_utc")),
)
LATEST_READINGS = TableSpec(
    "latest_readings",
    "station_id bigint, ts_utc timestamp, db_level decimal(5,2)",
    ("station_id",),
    SINGLE_PARTITION,
)


def read_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream messages from the Parquet files that arrive in ``input_dir``."""
    reader = spark.readStream.schema(schemas.FEED).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(input_dir)


def log_messages(location: str, batch_df: DataFrame, batch_id: int) -> Table:
    """Append a batch of complete messages to the log. Retries are safe because readers deduplicate."""
    message_log = Table(batch_df.sparkSession, location, MESSAGES)
    message_log.append(batch_df.withColumn("batch_id", F.lit(batch_id)))
    return message_log


def filter_complete_messages(messages: DataFrame) -> DataFrame:
    """Return messages with a non-null station, timestamp and level. The reported part of day is ignored."""
    return messages.dropna(subset=MEASUREMENT_COLUMNS).select(
        *MEASUREMENT_COLUMNS, *VERSION_COLUMNS
    )


def deduplicate_readings(messages: DataFrame) -> DataFrame:
    """Return the last complete message received per station and timestamp, breaking ties by highest message id."""
    return get_latest_rows(
        filter_complete_messages(messages), READING_KEY, VERSION_COLUMNS
    )


def validate_messages(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first store constraint that each message violates, or ``accepted``."""
    verdict = (
        F.when(has_null(*MEASUREMENT_COLUMNS), "missing_value")
        .when(F.col("is_registered").isNull(), "unknown_station")
        .when(has_bad_part_of_day(), "bad_part_of_day")
        .otherwise(ACCEPTED)
    )
    registered_df = stations.select("station_id", F.lit(True).alias("is_registered"))
    return messages.join(registered_df, "station_id", "left").select(
        *messages.columns, verdict.alias("verdict")
    )


def validate_feed(
    messages: DataFrame,
    stations: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and validate messages, routing each to the accepted or quarantine output under ``location``.

    Each batch writes its own partition, which a retry overwrites. The outputs are also used to detect duplicates
    across batches. Duplicates share the same ``received_at``, so only the batch's range of that column is read.
    """
    spark = messages.sparkSession
    filesystem.make_directory(spark, f"{location}/messages")

    def route_batch(batch_df: DataFrame, batch_id: int, _scratch: ScratchDir) -> None:
        min_micros, max_micros = batch_df.agg(
            *(F.unix_micros(agg_fn("received_at")) for agg_fn in (F.min, F.max))
        ).first()
        in_range = F.col("received_at").between(
            F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
        )
        processed_df = _read_routed_messages(spark, location).filter(
            (F.col("batch_id") < batch_id) & (in_range | F.isnull("received_at"))
        )
        new_df = batch_df.distinct().join(processed_df, "message_id", "anti")
        validated_df = validate_messages(new_df, stations).withColumn(
            "batch_id", F.lit(batch_id)
        )
        routed_df = validated_df.withColumn(
            "output",
            F.when(F.col("verdict") == ACCEPTED, ACCEPTED).otherwise(QUARANTINE),
        )
        writer = routed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("output", "batch_id").parquet(f"{location}/messages")

    return for_each_batch(messages, route_batch, checkpoint, every)


def _read_routed_messages(spark: SparkSession, location: str) -> DataFrame:
    reader = spark.read.schema(
        f"{schemas.FEED}, verdict string, output string, batch_id bigint"
    )
    return reader.parquet(f"{location}/messages")


def read_validated_messages(
    spark: SparkSession, location: str, output: str
) -> DataFrame:
    """Read the ``ACCEPTED`` or ``QUARANTINE`` output of ``validate_feed``."""
    return (
        _read_routed_messages(spark, location)
        .filter(F.col("output") == output)
        .drop("output", "batch_id")
    )


def upsert_feed(
    store: Store,
    messages: DataFrame,
    checkpoint: str,
    every: str | None = None,
    time_zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Upsert the latest message for each registered station and timestamp into the readings table.

    The message log is stored alongside the store's tables, and each batch's updates are written as a delta.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        candidates_df = (
            log_messages(store.location, batch_df, batch_id)
            .rows_near(batch_df)
            .join(batch_df, READING_KEY, "semi")
        )
        readings_df = deduplicate_readings(candidates_df).join(
            store.stations.rows(), "station_id", "semi"
        )
        part_of_day = clock.part_of_day(clock.local_clock_hour("ts_utc", time_zone))
        upsert_reading_changes(
            store,
            readings_df.select(*MEASUREMENT_COLUMNS, part_of_day.alias("part_of_day")),
            scratch,
        )

    return for_each_batch(
        filter_complete_messages(messages), upsert_batch, checkpoint, every
    )


def track_latest_readings(
    messages: DataFrame, location: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's latest reading in ``LATEST_READINGS``, ignoring any timestamped after ``received_at``."""
    table = Table(messages.sparkSession, location, LATEST_READINGS)
    valid_df = filter_complete_messages(messages).filter("ts_utc <= received_at")
    latest_df = get_latest_rows(valid_df, ["station_id"], ["ts_utc", *VERSION_COLUMNS])
    return for_each_batch(
        latest_df,
        lambda updates_df, _batch_id, _scratch: table.amend(updates_df),
        checkpoint,
        every,
    )


def get_station_status(
    stations: DataFrame,
    latest_df: DataFrame,
    as_of: datetime,
    stale_after: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return every station with its coordinates, latest reading and status (``live``, ``silent`` or ``no_data``)."""
    status = (
        F.when(F.col("ts_utc").isNull(), "no_data")
        .when(F.col("ts_utc") < clock.instant_literal(as_of - stale_after), "silent")
        .otherwise("live")
    )
    return stations.join(latest_df, "station_id", "left").select(
        "station_id",
        "name",
        "geom.lat",
        "geom.lon",
        F.col("ts_utc").alias("last_ts"),
        F.col("db_level").alias("last_level"),
        status.alias("status"),
    )
