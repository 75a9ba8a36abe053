"""Queries for noise level distributions and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonolake.operators import distribution, trends
from sonolake.sources.folder import TableFolder


def percentile_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute L10, L50 and L90 per station and local month."""
    return distribution.percentile_levels(TableFolder(spark, folder).readings)


def network_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute network-wide L10, L50 and L90 per local month and hour of day."""
    return distribution.network_percentiles(TableFolder(spark, folder).readings)


def active_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many stations reported, and how many reached 75 dB, per day, week and month."""
    return distribution.estimate_active_stations(TableFolder(spark, folder).readings)


def hourly_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find hourly levels that are high or low outliers for their station and hour of day."""
    return distribution.find_hourly_outliers(TableFolder(spark, folder).hourly)


def clipped_station_leq(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's Leq, using sigma clipping to exclude spikes and dropouts."""
    return distribution.sigma_clipped_leq(TableFolder(spark, folder).readings)


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the month-over-month change in each station's published levels."""
    return trends.monthly_change(TableFolder(spark, folder).daily)


def limit_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Count published levels above 65 dB by day or 55 dB by night, per station and month."""
    return trends.limit_exceedance(TableFolder(spark, folder).daily)


def level_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each station's published daytime levels."""
    return trends.fit_level_trends(TableFolder(spark, folder).daily)


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the date on which a station's daytime level shifted by 2 dB or more, e.g. after a recalibration."""
    return trends.detect_level_shifts(TableFolder(spark, folder).daily)
