"""Streaming sound level aggregations: hourly levels, sliding windows and peak hours.

Each micro-batch recomputes only the rows affected by its messages and appends them as a delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sonolake.functions import clock
from sonolake.functions.acoustics import energy_mean
from sonolake.operators import levels, peaks
from sonolake.scratch import ScratchDir
from sonolake.sources.table import SINGLE_PARTITION, Partitioning, Table, TableSpec
from sonolake.streaming.batches import for_each_batch
from sonolake.streaming.feed import (
    MEASUREMENT_COLUMNS,
    filter_complete_messages,
    log_messages,
    deduplicate_readings,
)

_PEAK_SCHEMA = "station_id bigint, d_kst date, hour_kst int, laeq decimal(6,2)"

HOURS = TableSpec(
    "live_hours",
    "station_id bigint, ts_hour_kst timestamp_ntz, n_samples int, laeq decimal(6,2)",
    ("station_id", "ts_hour_kst"),
    Partitioning("week_kst", lambda: clock.week_start("ts_hour_kst")),
)
DAY_PEAKS = TableSpec(
    "live_day_peaks",
    _PEAK_SCHEMA,
    ("station_id", "d_kst"),
    Partitioning("month_kst", lambda: clock.month_start("d_kst")),
)
GLOBAL_PEAKS = TableSpec(
    "live_global_peaks", _PEAK_SCHEMA, ("station_id",), SINGLE_PARTITION
)
WINDOWS = TableSpec(
    "live_windows",
    "station_id bigint, window_start timestamp, n_messages bigint, max_level decimal(5,2), leq double",
    ("station_id", "window_start"),
    Partitioning("week_kst", lambda: clock.local_week("window_start")),
)


def _refresh_hours(location: str, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch to the message log and recompute the affected hours from deduplicated messages.

    Subtracting a superseded level's energy would leave rounding error, so each hour is always fully recomputed.
    """
    hour = clock.local_hour_start("ts_utc").alias("ts_hour_kst")
    logged_df = (
        log_messages(location, batch_df, batch_id).rows_near(batch_df).select("*", hour)
    )
    candidates_df = logged_df.join(
        batch_df.select("station_id", hour), list(HOURS.key), "semi"
    )
    Table(batch_df.sparkSession, location, HOURS).amend(
        levels.hourly_laeq(deduplicate_readings(candidates_df))
    )


def track_hourly_levels(
    messages: DataFrame, location: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the equivalent sound level (LAeq) per station and local hour in ``HOURS``."""

    def process_batch(batch_df: DataFrame, batch_id: int, _scratch: ScratchDir) -> None:
        _refresh_hours(location, batch_df, batch_id)

    return for_each_batch(
        filter_complete_messages(messages), process_batch, checkpoint, every
    )


def _refresh_global_peaks(
    global_peaks: Table, day_peaks: Table, updates_df: DataFrame, scratch: ScratchDir
) -> None:
    """Update global peaks from changed daily peaks. A station's history is needed only if its global peak decreased."""
    current_df = global_peaks.rows_near(updates_df).join(
        updates_df, "station_id", "semi"
    )
    new_levels_df = updates_df.selectExpr(*DAY_PEAKS.key, "laeq AS laeq_now")
    current_df = scratch.keep(
        current_df.join(new_levels_df, list(DAY_PEAKS.key), "left")
    )
    candidates_df = updates_df.unionByName(
        current_df.filter("laeq_now IS NULL").drop("laeq_now")
    )
    decreased_df = current_df.filter("laeq_now < laeq")
    min_station_id, max_station_id = decreased_df.agg(
        F.min("station_id"), F.max("station_id")
    ).first()
    if min_station_id is not None:
        history_df = day_peaks.rows().filter(
            F.col("station_id").between(min_station_id, max_station_id)
        )
        candidates_df = candidates_df.unionByName(
            history_df.join(decreased_df, "station_id", "semi")
        )
    global_peaks.amend(peaks.global_peaks(candidates_df))


def track_peaks(
    messages: DataFrame, location: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURS`` and the peak tables. A correction that lowers an hourly level can invalidate a peak."""
    hourly_levels, day_peaks, global_peaks = (
        Table(messages.sparkSession, location, spec)
        for spec in (HOURS, DAY_PEAKS, GLOBAL_PEAKS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        _refresh_hours(location, batch_df, batch_id)
        hour = clock.local_hour_start("ts_utc").alias("ts_hour_kst")
        affected_df = batch_df.select(
            "station_id", hour, clock.local_date("ts_utc").alias("d_kst")
        )
        hourly_df = peaks.select_hourly_levels(
            hourly_levels.rows_near(affected_df)
        ).join(affected_df, list(DAY_PEAKS.key), "semi")
        updates_df = scratch.keep(peaks.daily_peaks(hourly_df))
        day_peaks.amend(updates_df)
        _refresh_global_peaks(global_peaks, day_peaks, updates_df, scratch)

    return for_each_batch(
        filter_complete_messages(messages), process_batch, checkpoint, every
    )


def read_live_peaks(spark: SparkSession, location: str) -> DataFrame:
    """Read the daily and global peaks maintained by ``track_peaks``, distinguished by the ``kind`` column."""
    day_peaks_df, global_peaks_df = (
        Table(spark, location, spec)
        .rows()
        .select("station_id", F.lit(kind).alias("kind"), "d_kst", "hour_kst", "laeq")
        for spec, kind in (
            (DAY_PEAKS, peaks.DAY_PEAK),
            (GLOBAL_PEAKS, peaks.GLOBAL_PEAK),
        )
    )
    return day_peaks_df.unionByName(global_peaks_df)


def _assign_windows(messages: DataFrame, length: str, step: str) -> DataFrame:
    return messages.select("*", F.window("ts_utc", length, step)).withColumn(
        "window_start", F.col("window.start")
    )


def track_sliding_leq(
    messages: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Maintain each station's sliding ``WINDOWS``. Duplicates count once; a correction counts as another message."""
    table = Table(messages.sparkSession, location, WINDOWS)

    def process_batch(batch_df: DataFrame, batch_id: int, _scratch: ScratchDir) -> None:
        affected_df = _assign_windows(batch_df, length, step)
        lookup_keys_df = affected_df.selectExpr(
            "station_id", "explode(array(window.start, ts_utc, window.end)) AS ts_utc"
        )
        logged_df = (
            log_messages(location, batch_df, batch_id)
            .rows_near(lookup_keys_df)
            .select(*MEASUREMENT_COLUMNS, "message_id")
        )
        windowed_df = (
            _assign_windows(logged_df, length, step)
            .drop("window")
            .join(affected_df, list(WINDOWS.key), "semi")
            .distinct()
        )
        table.amend(
            windowed_df.groupBy(*WINDOWS.key).agg(
                F.count("*").alias("n_messages"),
                F.max("db_level").alias("max_level"),
                energy_mean("db_level").alias("leq"),
            )
        )

    return for_each_batch(
        filter_complete_messages(messages), process_batch, checkpoint, every
    )
