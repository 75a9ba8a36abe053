"""Queries for equivalent levels at each time granularity."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sonolake.operators import levels, series
from sonolake.sources.folder import TableFolder


def readings_in_range(
    spark: SparkSession,
    folder: str,
    from_utc: datetime | None = datetime(2024, 1, 28, 15, tzinfo=UTC),
    to_utc: datetime | None = datetime(2024, 2, 4, 15, tzinfo=UTC),
) -> DataFrame:
    """Return the readings in a half-open time range, by default a local week that spans a month boundary."""
    return levels.filter_readings_by_time(
        TableFolder(spark, folder).readings, from_utc, to_utc
    )


def hourly_laeq(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one equivalent level per station and local hour, regardless of the sampling rate."""
    return levels.hourly_laeq(TableFolder(spark, folder).readings)


def monthly_leq(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each registered station's equivalent level per UTC month."""
    tables = TableFolder(spark, folder)
    return levels.monthly_leq(tables.readings, tables.stations)


def hour_of_day_leq(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each registered station's equivalent level by local hour of day, across all dates."""
    tables = TableFolder(spark, folder)
    return levels.hour_of_day_leq(tables.readings, tables.stations)


def daily_levels_from_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day, night and 24-hour levels from the readings, including dates with no published level."""
    return levels.daily_levels(TableFolder(spark, folder).readings)


def day_night_leq_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's levels by local month and part of day, with subtotals for each and an overall total."""
    return levels.day_night_totals(TableFolder(spark, folder).readings)


def weekday_weekend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each station's weekend and weekday levels by hour of day."""
    return levels.weekday_weekend_profile(TableFolder(spark, folder).readings)


def loudest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten loudest stations per local month, ranked separately for day and night."""
    tables = TableFolder(spark, folder)
    return levels.rank_loudest_stations(tables.readings, tables.stations)


def weekly_leq_from_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the stored hourly levels to time-weighted and sample-weighted weekly levels."""
    return levels.weekly_leq(TableFolder(spark, folder).hourly)


def daily_lden(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the day-evening-night level (Lden) per station and date."""
    return levels.daily_lden(TableFolder(spark, folder).hourly)


def rolling_24h_leq(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the equivalent level over a trailing 24-hour window for each station's hourly rows."""
    return series.rolling_leq(TableFolder(spark, folder).hourly, hours=24)
