"""Queries for data quality and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.operators import integrity, quality, series
from sonolake.operators.joins import union_all
from sonolake.scratch import ScratchDir
from sonolake.sources.folder import TableFolder


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count integrity constraint violations in the store's four tables and the incoming feed."""
    tables = TableFolder(spark, folder)
    return integrity.constraint_audit(
        {**tables.snapshot().by_name(), "reading_feed": tables.feed}
    )


def reconcile_daily_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the published day and night levels are within 1 dB of those computed from the readings."""
    tables = TableFolder(spark, folder)
    return quality.reconcile_daily_levels(tables.daily, tables.readings)


def hourly_rollup_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report drift between the stored hourly levels and those recomputed from the readings."""
    tables = TableFolder(spark, folder)
    return quality.hourly_rollup_drift(tables.hourly, tables.readings)


def staged_row_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count mergeable rows and rejected rows by reason for each file in the three staging tables."""
    tables = TableFolder(spark, folder)
    staging_tables = {
        "staged_readings": tables.staged_readings,
        "staged_hour_levels": tables.staged_hour_levels,
        "staged_day_night": tables.staged_day_night,
    }
    return union_all(
        quality.staged_row_outcomes(df, tables.stations).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in staging_tables.items()
    )


def correction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged readings whose level changed between files, with the previous and new levels."""
    return quality.correction_history(
        TableFolder(spark, folder).staged_readings, ScratchDir(spark)
    )


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of hours with readings for each registered station and month."""
    tables = TableFolder(spark, folder)
    return quality.station_coverage(tables.stations, tables.readings, ScratchDir(spark))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps longer than one hour between a station's consecutive readings."""
    return series.find_reading_gaps(TableFolder(spark, folder).readings)


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of six or more consecutive readings with identical levels."""
    return series.find_stuck_sensor_runs(TableFolder(spark, folder).readings)


def fill_hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly levels with gaps of up to three missing hours filled by linear interpolation."""
    return series.fill_hourly_gaps(TableFolder(spark, folder).hourly)
