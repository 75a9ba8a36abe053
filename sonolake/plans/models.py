"""Queries that fit a model and return its estimates."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sonolake.models import (
    clusters,
    date_effects,
    forecast,
    night_levels,
    peak_causes,
    retractions,
)
from sonolake.scratch import ScratchDir
from sonolake.sinks.output import write_output
from sonolake.sources.folder import TableFolder


def date_adjusted_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust levels for date effects so that stations measured on different dates are comparable."""
    return date_effects.date_adjusted_levels(
        TableFolder(spark, folder).daily, ScratchDir(spark)
    )


def profile_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Group stations into four clusters by daily noise profile and write the centroids to ``cluster_profiles``."""
    scratch = ScratchDir(spark)
    clustering = clusters.cluster_profiles(
        clusters.day_profiles(TableFolder(spark, folder).readings), scratch
    )
    write_output(
        clustering.centres, output or scratch.new_path("model"), "cluster_profiles"
    )
    return clustering.members


def hourly_forecast(
    spark: SparkSession, folder: str, start: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Return actual and forecast hourly levels for the week from local time ``start``, training on earlier hours."""
    return forecast.backtest(TableFolder(spark, folder).hourly, start)


def impute_night_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing night levels and predict a holdout set for evaluation."""
    return night_levels.impute_with_holdout(TableFolder(spark, folder).daily)


def peak_cause_classes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Classify each unusually loud daily peak as an event or a sensor fault and return it with its features.

    The model's accuracy on held-out stations is written to ``peak_cause_score``.
    """
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    causes = peak_causes.classify_peaks(tables.readings, tables.stations, scratch)
    write_output(causes.score, output or scratch.new_path("model"), "peak_cause_score")
    return causes.peaks


def retraction_risk(
    spark: SparkSession,
    folder: str,
    train_before: datetime = datetime(2024, 3, 1, 15, tzinfo=UTC),
) -> DataFrame:
    """Predict the retraction probability of each feed reading first received at or after ``train_before``."""
    return retractions.score_retraction_risk(
        TableFolder(spark, folder).feed, train_before, ScratchDir(spark)
    )
