"""The loudest hour of each day and of a whole period. The earliest hour wins a tie."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions.acoustics import from_hundredths, to_hundredths
from sonolake.functions.clock import wall_clock_literal

DAY_PEAK = "day_peak"
GLOBAL_PEAK = "global_peak"


def select_hourly_levels(
    hourly: DataFrame,
    station_id: int | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Hourly levels by date and clock hour, optionally of one station and within ``[date_from, date_to)``.

    The bounds are put on the stored columns, so that they prune months and row groups.
    """
    by_month = "month_kst" in hourly.columns
    if station_id is not None:
        hourly = hourly.filter(F.col("station_id") == station_id)
    if date_from is not None:
        hourly = hourly.filter(
            F.col("ts_hour_kst")
            >= wall_clock_literal(datetime.combine(date_from, time()))
        )
        if by_month:
            hourly = hourly.filter(F.col("month_kst") >= date_from.replace(day=1))
    if date_to is not None:
        hourly = hourly.filter(
            F.col("ts_hour_kst") < wall_clock_literal(datetime.combine(date_to, time()))
        )
        if by_month:
            hourly = hourly.filter(F.col("month_kst") < date_to)
    return hourly.select(
        "station_id",
        F.to_date("ts_hour_kst").alias("d_kst"),
        F.hour("ts_hour_kst").alias("hour_kst"),
        "laeq",
    )


def daily_peaks(hours: DataFrame) -> DataFrame:
    """The loudest row of an ``hourly_slice`` per station and date.

    Level and hour are folded into one number that ranks the rows, which makes this a hash aggregate with
    no sort.
    """
    rank = to_hundredths("laeq") * 24 + (23 - F.col("hour_kst"))
    best = hours.groupBy("station_id", "d_kst").agg(F.max(rank).alias("rank"))
    return best.select(
        "station_id",
        "d_kst",
        (23 - F.pmod("rank", F.lit(24))).cast("int").alias("hour_kst"),
        from_hundredths(F.floor(F.col("rank") / 24)).alias("laeq"),
    )


def _with_peak_rank(day_peaks: DataFrame) -> DataFrame:
    """Rank each station's day peaks; a window holds one row per calendar date."""
    loudest_first = Window.partitionBy("station_id").orderBy(F.desc("laeq"), "d_kst")
    return day_peaks.withColumn("place", F.row_number().over(loudest_first))


def global_peaks(day_peaks: DataFrame) -> DataFrame:
    """The loudest of each station's ``daily_peaks``."""
    return (
        _with_peak_rank(day_peaks)
        .filter("place = 1")
        .select("station_id", "d_kst", "hour_kst", "laeq")
    )


def tagged_peaks(hours: DataFrame) -> DataFrame:
    """Day peaks and global peaks in one pass, told apart by ``kind``. A global peak appears as both."""
    both = F.lit([DAY_PEAK, GLOBAL_PEAK])
    daily_only = F.lit([DAY_PEAK])
    kinds = F.when(F.col("place") == 1, both).otherwise(daily_only)
    placed = _with_peak_rank(daily_peaks(hours))
    return placed.select(
        "station_id", F.explode(kinds).alias("kind"), "d_kst", "hour_kst", "laeq"
    )


def peak_report(
    hourly: DataFrame,
    station_id: int | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Day peaks by date and then the global peak of each station, within the optional bounds."""
    peaks = tagged_peaks(select_hourly_levels(hourly, station_id, date_from, date_to))
    return peaks.orderBy("station_id", "kind", "d_kst")


def peak_hour_distribution(hourly: DataFrame) -> DataFrame:
    """How many of a station's day peaks fall on each clock hour, and which hour is the usual one."""
    by_hour = (
        daily_peaks(select_hourly_levels(hourly))
        .groupBy("station_id", "hour_kst")
        .agg(F.count("*").alias("n_days"), F.max("laeq").alias("max_laeq"))
    )
    commonest_first = Window.partitionBy("station_id").orderBy(
        F.desc("n_days"), "hour_kst"
    )
    all_hours = commonest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return by_hour.withColumns(
        {
            "share": F.col("n_days") / F.sum("n_days").over(all_hours),
            "is_usual": F.row_number().over(commonest_first) == 1,
        }
    )
