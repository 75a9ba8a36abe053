"""Trend analysis of the published daily levels.

A station has at most one daily row per date, so every window partition is bounded by the number of dates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.functions.acoustics import (
    to_hundredths,
    round_level,
    wide_range_energy_mean,
)


def _group_by_station_month(daily: DataFrame) -> GroupedData:
    return daily.groupBy("station_id", clock.month_start("d_kst").alias("month_start"))


def day_series(daily: DataFrame) -> DataFrame:
    """Return the published day levels as integers: ``day`` since the Unix epoch and ``level`` in hundredths."""
    return daily.filter(F.col("laeq_day").isNotNull()).select(
        "station_id",
        F.unix_date("d_kst").alias("day"),
        to_hundredths("laeq_day").alias("level"),
    )


def monthly_change(daily: DataFrame) -> DataFrame:
    """Compute each station's monthly day and night levels and their change from the previous calendar month."""
    monthly = _group_by_station_month(daily).agg(
        round_level(wide_range_energy_mean("laeq_day")).alias("leq_day"),
        round_level(wide_range_energy_mean("laeq_night")).alias("leq_night"),
    )
    station_window = Window.partitionBy("station_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(station_window) == F.add_months(
        "month_start", -1
    )
    return monthly.withColumns(
        {
            f"{part}_change": F.when(
                is_consecutive,
                F.col(f"leq_{part}") - F.lag(f"leq_{part}").over(station_window),
            )
            for part in ("day", "night")
        }
    )


def limit_exceedance(
    daily: DataFrame, day_limit: int | Decimal = 65, night_limit: int | Decimal = 55
) -> DataFrame:
    """Count day and night limit exceedances and find the maximum excess, per station and month."""
    day_excess = F.col("laeq_day") - day_limit
    night_excess = F.col("laeq_night") - night_limit
    max_excess = F.greatest(day_excess, night_excess)
    return _group_by_station_month(daily).agg(
        F.count("laeq_day").alias("n_days"),
        F.count_if(day_excess > 0).alias("n_days_over"),
        F.count("laeq_night").alias("n_nights"),
        F.count_if(night_excess > 0).alias("n_nights_over"),
        F.count_if((day_excess > 0) & (night_excess > 0)).alias("n_both_over"),
        F.max(F.when(max_excess > 0, max_excess))
        .cast("decimal(7,2)")
        .alias("max_excess"),
    )


def fit_level_trends(daily: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit a least-squares line to each station's day levels and return its endpoints and slope per 30 days.

    The sums are exact integers, so a constant series has a slope of exactly 0.
    """
    sums = (
        day_series(daily)
        .selectExpr("station_id", "bigint(day) AS x", "level AS y")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n"),
            F.min("x").alias("first_x"),
            F.max("x").alias("last_x"),
            *(
                F.sum(F.expr(term)).cast("decimal(19,0)").alias(name)
                for name, term in {
                    "sx": "x",
                    "sy": "y",
                    "sxx": "x * x",
                    "sxy": "x * y",
                }.items()
            ),
        )
    )
    fitted = sums.filter(F.col("n") >= max(min_days, 2)).withColumn(
        "slope", F.expr("double(n * sxy - sx * sy) / double(n * sxx - sx * sx)")
    )
    return fitted.selectExpr(
        "station_id",
        "n AS n_days",
        "date_from_unix_date(int(first_x)) AS first_date",
        "(double(sy) + slope * double(n * first_x - sx)) / (100 * n) AS start_level",
        "(double(sy) + slope * double(n * last_x - sx)) / (100 * n) AS end_level",
        "slope * 30 / 100 AS db_per_30_days",
    )


def detect_level_shifts(
    daily: DataFrame, min_segment_days: int = 7, min_shift_db: float = 2
) -> DataFrame:
    """Find the best single change point in each station's day levels, if the mean shifts by at least ``min_shift_db``.

    A split reduces the squared error in proportion to ``contrast^2 / pairs``. Splits are ranked by the integer
    quotient and then the remainder of that fraction, so exact ties are preserved and broken by earliest date.
    """
    station_window = Window.partitionBy("station_id").orderBy("day")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = day_series(daily).select(
        "station_id",
        "day",
        F.count("*").over(preceding_window).alias("n_before"),
        (F.count("*").over(full_window) - F.count("*").over(preceding_window)).alias(
            "n_after"
        ),
        F.sum("level").over(preceding_window).alias("sum_before"),
        (
            F.sum("level").over(full_window) - F.sum("level").over(preceding_window)
        ).alias("sum_after"),
    )
    scored_splits = splits.filter(
        F.least("n_before", "n_after") >= min_segment_days
    ).selectExpr(
        "*",
        "n_before * n_after AS pairs",
        "cast(sum_before * n_after - sum_after * n_before AS decimal(19,0)) AS contrast",
        "contrast * contrast % pairs AS remainder",
    )
    rank_window = Window.partitionBy("station_id").orderBy(
        F.expr("(contrast * contrast - remainder) / pairs").desc(),
        F.expr("double(remainder) / pairs").desc(),
        "day",
    )
    best_splits = scored_splits.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter("place = 1")
    return best_splits.filter(
        F.abs("contrast") >= F.col("pairs") * round(min_shift_db * 100)
    ).selectExpr(
        "station_id",
        "date_from_unix_date(day) AS shift_date",
        "n_before",
        "n_after",
        "sum_before / (100 * n_before) AS mean_before",
        "sum_after / (100 * n_after) AS mean_after",
    )
