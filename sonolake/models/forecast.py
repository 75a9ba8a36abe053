"""Forecast each station's hourly levels from its weekly seasonality and recent drift.

A week has 48 *slots*: 24 clock hours for weekdays and 24 for weekends. A slot's forecast is the station's mean,
plus the hour effect, the day-type effect and their interaction, plus a drift term from the recent residuals.
Effects estimated from few rows are shrunk towards zero. All stations are fitted in one aggregation.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.operators.joins import join_aggregate

# (grouping columns, prior weight) per effect. The prior weight is a pseudo-count of rows with zero effect.
_EFFECTS = (((), 0), (("hour",), 0.1), (("is_weekend",), 5), (("slot",), 4))

_DRIFT_HALF_LIFE_DAYS = 7
_DRIFT_PRIOR_ROWS = 25


def _hour_of_day_slot() -> Column:
    return (
        F.hour("ts_hour_kst") + clock.is_weekend("ts_hour_kst").cast("int") * 24
    ).alias("slot")


def fit(hourly: DataFrame, until: datetime, min_rows: int = 168) -> DataFrame:
    """Fit a model on the rows before local time ``until``, for stations with at least ``min_rows`` such rows.

    The result has the ``predicted`` level per station and slot. ``baseline`` is the naive forecast: the station's
    latest level at that clock hour, falling back to its latest level overall.
    """
    cutoff = clock.wall_clock_literal(until)
    age_days = (
        clock.wall_clock_micros(cutoff) - clock.wall_clock_micros("ts_hour_kst")
    ) / clock.MICROS_PER_DAY
    recency_weight = F.pow(0.5, age_days / _DRIFT_HALF_LIFE_DAYS)
    level = F.col("laeq").cast("double")
    sums = F.struct(
        F.count("*").alias("n"),
        F.sum(level).alias("total"),
        F.sum(recency_weight).alias("recent_n"),
        F.sum(recency_weight * level).alias("recent_total"),
        F.max("ts_hour_kst").alias("last_hour"),
        F.max_by("laeq", "ts_hour_kst").alias("last_level"),
    )
    stats = (
        hourly.filter(F.col("ts_hour_kst") < cutoff)
        .groupBy("station_id", _hour_of_day_slot())
        .agg(sums.alias("sums"))
    )
    slots = (
        stats.groupBy("station_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "sums"))).alias("seen"),
            F.sum("sums.n").alias("rows"),
        )
        .filter(F.col("rows") >= min_rows)
        .selectExpr("station_id", "seen", "explode(sequence(0, 47)) AS slot")
        .selectExpr(
            "station_id",
            "slot",
            "slot % 24 AS hour",
            "slot >= 24 AS is_weekend",
            "seen[slot] AS sums",
        )
        .select(
            "station_id",
            "slot",
            "hour",
            "is_weekend",
            "sums.*",
            F.lit(0.0).alias("predicted"),
        )
    )
    for group_cols, prior_rows in _EFFECTS:
        effect_window = Window.partitionBy("station_id", *group_cols)
        residual_sum = F.sum(F.expr("total - n * predicted")).over(effect_window)
        effect = F.coalesce(
            residual_sum / (F.sum("n").over(effect_window) + prior_rows), F.lit(0.0)
        )
        slots = slots.withColumn("predicted", F.col("predicted") + effect)
    station_window = Window.partitionBy("station_id")
    hour_window = Window.partitionBy("station_id", "hour")
    weighted_residual_sum = F.sum(F.expr("recent_total - recent_n * predicted")).over(
        station_window
    )
    drift = weighted_residual_sum / (
        F.sum("recent_n").over(station_window) + _DRIFT_PRIOR_ROWS
    )
    latest_level = F.max_by("last_level", "last_hour")
    return slots.select(
        "station_id",
        "slot",
        F.coalesce(
            latest_level.over(hour_window), latest_level.over(station_window)
        ).alias("baseline"),
        (F.col("predicted") + drift).alias("predicted"),
    )


def predict(model: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``predicted`` per ``station_id`` and ``ts_hour_kst``, dropping stations with no model."""
    return join_aggregate(
        hours.select("*", _hour_of_day_slot()), model, ["station_id", "slot"]
    ).drop("slot")


def backtest(
    hourly: DataFrame, start: datetime, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return actual and forecast levels over ``horizon`` from ``start``, training only on earlier rows."""
    hour = F.col("ts_hour_kst")
    in_horizon = (hour >= clock.wall_clock_literal(start)) & (
        hour < clock.wall_clock_literal(start + horizon)
    )
    return predict(
        fit(hourly, start),
        hourly.filter(in_horizon).select("station_id", "ts_hour_kst", "laeq"),
    )
