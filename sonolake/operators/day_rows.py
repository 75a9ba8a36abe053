"""Day rows: one row per station and date, with ``slots`` holding hour labels 1 to 24 in hundredths of a decibel.

Loads validate files and apply corrections in this wide format, so they shuffle 24 times fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.functions.acoustics import READING_TYPE, from_hundredths, to_hundredths
from sonolake.functions.clock import HOUR_LABELS, LOCAL_ZONE


def pivot_hours(df: DataFrame, key: Sequence[str], level_col: str) -> DataFrame:
    """Pivot long to wide, returning one day row per key. ``n_repeated`` counts the hour labels with duplicates."""
    slots_sql = ", ".join(
        f"max(hundredths) FILTER (WHERE hour_label = {label})" for label in HOUR_LABELS
    )
    duplicates_sql = " + ".join(
        f"int(count(*) FILTER (WHERE hour_label = {label}) > 1)"
        for label in HOUR_LABELS
    )
    scaled = df.withColumn("hundredths", to_hundredths(level_col).cast("int"))
    return scaled.groupBy(*key).agg(
        F.expr(f"array({slots_sql}) AS slots"),
        F.expr(f"{duplicates_sql} AS n_repeated"),
    )


def merge_latest_day_rows(
    day_rows: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Merge day rows by key, taking the latest non-null value of each hour and of any day and night levels.

    A blank cell in a correction therefore never overwrites an earlier value.
    """

    def latest_sql(column: str) -> str:
        return f"max_by({column}, version) FILTER (WHERE {column} IS NOT NULL)"

    slots_sql = ", ".join(latest_sql(f"slots[{label - 1}]") for label in HOUR_LABELS)
    daily_aggs = (
        F.expr(f"{latest_sql(name)} AS {name}")
        for name in ("laeq_day", "laeq_night")
        if name in day_rows.columns
    )
    return (
        day_rows.withColumn("version", F.struct(*version_cols))
        .groupBy(*key)
        .agg(F.expr(f"array({slots_sql}) AS slots"), *daily_aggs)
    )


def _explode_filled_slots(day_rows: DataFrame) -> DataFrame:
    slots = day_rows.select("*", F.posexplode("slots").alias("slot", "hundredths"))
    return slots.filter(F.col("hundredths").isNotNull()).withColumn(
        "hour_label", F.col("slot") + 1
    )


def count_latest_values_by_file(
    day_rows: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Count the hourly and daily values that ``merge_latest_day_rows`` takes from each ``path``.

    The counts are ``n_hourly_won`` and ``n_daily_won``. Files that contribute no values are omitted.
    """
    source_paths = day_rows.selectExpr(
        *dict.fromkeys((*key, *version_cols)),
        "transform(slots, level -> if(level IS NULL, NULL, path)) AS slots",
        "if(laeq_day IS NULL, NULL, path) AS laeq_day",
    )
    latest = merge_latest_day_rows(source_paths, key, version_cols)
    latest_paths = latest.selectExpr(
        "posexplode(array_prepend(slots, laeq_day)) (slot, path)"
    )
    return (
        latest_paths.dropna()
        .groupBy("path")
        .agg(
            F.count_if(F.col("slot") > 0).alias("n_hourly_won"),
            F.count_if(F.col("slot") == 0).alias("n_daily_won"),
        )
    )


def to_readings(day_rows: DataFrame, last_id: int, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return one reading per non-null slot. Each 1-based ``day_no`` reserves a block of 24 ids after ``last_id``.

    An hour skipped by a DST transition maps to the same instant as the next hour, which takes precedence.
    """
    instant, next_instant = (
        clock.local_to_utc("d_kst", F.col("hour_label") + offset, zone)
        for offset in (0, 1)
    )
    is_dst_duplicate = (instant == next_instant) & F.get(
        "slots", "hour_label"
    ).isNotNull()
    slots = _explode_filled_slots(day_rows).filter(~is_dst_duplicate)
    return slots.select(
        (
            (F.col("day_no") - 1) * len(HOUR_LABELS) + F.col("hour_label") + last_id
        ).alias("reading_id"),
        "station_id",
        instant.alias("ts_utc"),
        from_hundredths("hundredths", READING_TYPE).alias("db_level"),
        clock.part_of_day("slot").alias("part_of_day"),
    )


def to_hourly_levels(day_rows: DataFrame) -> DataFrame:
    """Return one pre-aggregated hourly level per non-null slot, with a null sample count."""
    return _explode_filled_slots(day_rows).select(
        "station_id",
        clock.label_to_wall_clock("d_kst", "hour_label").alias("ts_hour_kst"),
        F.lit(None).cast("int").alias("n_samples"),
        from_hundredths("hundredths").alias("laeq"),
    )
