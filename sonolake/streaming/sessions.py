"""Sessionize each station's loud messages into alert sessions, separated by an inactivity gap.

Spark's session windows either close sessions with a watermark or emit all of them in every batch. Here an
arbitrarily late message may bridge two sessions, so session state is stored in a table and each batch is
merged into it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sonolake.functions import clock
from sonolake.operators.joins import join_aggregate
from sonolake.scratch import ScratchDir
from sonolake.sources.table import Partitioning, Table, TableSpec
from sonolake.streaming.batches import for_each_batch
from sonolake.streaming.feed import filter_complete_messages, log_messages

SESSIONS = TableSpec(
    "loud_sessions",
    "station_id bigint, first_ts timestamp, last_ts timestamp, n_messages bigint, max_level decimal(5,2), "
    "batch_id bigint",
    ("station_id", "last_ts"),
    Partitioning("week_kst", lambda: clock.local_week("last_ts")),
)


def _aggregate_by_slot(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate messages by station and time slot of length ``gap``. A slot never spans two sessions."""
    slot = F.floor(F.unix_seconds("ts_utc") / int(gap.total_seconds()))
    return (
        messages.groupBy("station_id", slot.alias("slot"))
        .agg(
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
            F.count("*").alias("n_messages"),
            F.max("db_level").alias("max_level"),
        )
        .drop("slot")
    )


def _assign_session_ids(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Assign the same per-station ``session`` ID to intervals that overlap or are at most ``gap`` apart."""
    station_window = Window.partitionBy("station_id").orderBy("first_ts", "batch_id")
    prev_max_ts = F.max("last_ts").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(F.col("first_ts") - prev_max_ts <= gap, 0).otherwise(1)
    return intervals.withColumn(
        "session",
        F.sum(is_new_session).over(
            station_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )


def merge_into_sessions(
    table: Table,
    messages: DataFrame,
    batch_id: int,
    gap: timedelta,
    scratch: ScratchDir,
) -> None:
    """Merge new, already deduplicated messages into the stored sessions.

    Each session records the last batch that updated it, which makes retries idempotent: if that ID matches
    ``batch_id``, the session's count already includes this batch. Superseded sessions are deleted last, so a
    partially failed batch loses no data.
    """
    gap_micros = gap // timedelta(microseconds=1)
    station_bounds = messages.groupBy("station_id").agg(
        F.timestamp_micros(F.unix_micros(F.min("ts_utc")) - gap_micros).alias(
            "earliest"
        ),
        F.timestamp_micros(F.unix_micros(F.max("ts_utc")) + gap_micros).alias("latest"),
    )
    batch_bounds = station_bounds.agg(
        clock.local_week(F.min("earliest")), F.min("station_id"), F.max("station_id")
    )
    first_week, min_station_id, max_station_id = batch_bounds.first()
    if first_week is None:
        return
    recent_sessions = table.read().filter(
        (F.col("week_kst") >= first_week)
        & F.col("station_id").between(min_station_id, max_station_id)
    )
    candidates = join_aggregate(recent_sessions, station_bounds, "station_id").filter(
        "last_ts >= earliest AND first_ts <= latest"
    )
    intervals = candidates.select(*table.columns).unionByName(
        _aggregate_by_slot(messages, gap), allowMissingColumns=True
    )
    replayed_count = F.max(F.when(F.col("batch_id") == batch_id, F.col("n_messages")))
    sessions = (
        _assign_session_ids(intervals, gap)
        .groupBy("station_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.coalesce(replayed_count, F.sum("n_messages")).alias("n_messages"),
            F.max("max_level").alias("max_level"),
            F.bool_or(F.col("batch_id").isNull()).alias("has_news"),
            F.collect_list(
                F.when(F.col("batch_id").isNotNull(), F.col("last_ts"))
            ).alias("absorbed"),
        )
    )
    updated_sessions = scratch.keep(
        sessions.filter("has_news").withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
    )
    table.amend(updated_sessions)
    superseded_keys = updated_sessions.select(
        "station_id",
        F.explode(F.array_remove("absorbed", F.col("last_ts"))).alias("last_ts"),
    )
    table.retract(superseded_keys)


def track_loud_sessions(
    messages: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
    loud_from: float = 70,
    gap: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Start a streaming query that incrementally updates ``SESSIONS``.

    Each message is counted once. Neither messages below ``loud_from`` nor corrections close a session.
    """
    table = Table(messages.sparkSession, location, SESSIONS)
    loud_messages = filter_complete_messages(messages).filter(
        F.col("db_level") >= loud_from
    )

    def merge_batch(batch: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        logged_messages = log_messages(f"{location}/loud", batch, batch_id).rows_near(
            batch
        )
        new_messages = batch.distinct().join(
            logged_messages.filter(F.col("batch_id") < batch_id), "message_id", "anti"
        )
        merge_into_sessions(table, scratch.keep(new_messages), batch_id, gap, scratch)

    return for_each_batch(loud_messages, merge_batch, checkpoint, every)
