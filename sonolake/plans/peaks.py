"""Queries for the loudest hours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sonolake.operators import levels, peaks, series
from sonolake.sources.folder import TableFolder


def peak_report(
    spark: SparkSession,
    folder: str,
    station_id: int | None = None,
    date_from: date | None = date(2024, 1, 10),
    date_to: date | None = date(2024, 2, 3),
) -> DataFrame:
    """Return each station's daily and overall peaks from the stored hourly levels in ``[date_from, date_to)``."""
    return peaks.peak_report(
        TableFolder(spark, folder).hourly, station_id, date_from, date_to
    )


def peaks_from_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's daily and overall peak hours directly from its readings."""
    return peaks.tagged_peaks(
        peaks.select_hourly_levels(
            levels.hourly_laeq(TableFolder(spark, folder).readings)
        )
    )


def global_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's loudest hour on record."""
    return peaks.global_peaks(
        peaks.daily_peaks(peaks.select_hourly_levels(TableFolder(spark, folder).hourly))
    )


def peak_hour_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of each station's daily peaks by hour of day."""
    return peaks.peak_hour_distribution(TableFolder(spark, folder).hourly)


def loud_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more consecutive hours at or above 70 dB."""
    return series.find_loud_episodes(TableFolder(spark, folder).hourly)
