"""Per-station time series operators: rolling levels, loud episodes, gaps and stuck sensor detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions.acoustics import (
    REFERENCE_LEVELS,
    from_hundredths,
    to_hundredths,
    wide_range_decibels,
    wide_range_energies,
)
from sonolake.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND
from sonolake.operators.slices import (
    ROWS_PER_SLICE,
    find_runs,
    slice_hours,
    slice_readings,
)
from sonolake.scratch import ScratchDir


def rolling_leq(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the row count, equivalent level and maximum over a trailing window of ``hours`` for each hourly row.

    The window is time-based, so it contains fewer rows when hours are missing.
    """
    window_micros = hours * MICROS_PER_HOUR
    window = (
        Window.partitionBy("station_id", "slice")
        .orderBy("micros")
        .rangeBetween(1 - window_micros, 0)
    )
    with_energies = slice_hours(
        hourly.select("station_id", "ts_hour_kst", "laeq"), window_micros
    ).withColumns({**wide_range_energies("laeq"), "hundredths": to_hundredths("laeq")})
    aggregates = {
        "n_hours": F.count("*"),
        "top": F.max("hundredths"),
        **{name: F.sum(name) for name in REFERENCE_LEVELS},
    }
    rolling = with_energies.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    ).select(
        "station_id",
        "ts_hour_kst",
        F.col("n_hours").cast("int"),
        wide_range_decibels(lambda name: F.col(name) / F.col("n_hours")).alias(
            f"leq_{hours}h"
        ),
        from_hundredths("top").alias(f"max_{hours}h"),
        "is_own",
    )
    return rolling.filter("is_own").drop("is_own")


def fill_hourly_gaps(hourly: DataFrame, max_hours: int = 4) -> DataFrame:
    """Fill missing hourly levels by linear interpolation between rows 2 to ``max_hours`` whole hours apart."""
    slice_window = Window.partitionBy("station_id", "slice").orderBy("micros")
    levels = hourly.select("station_id", "ts_hour_kst", F.col("laeq").cast("double"))
    lagged = slice_hours(levels, max_hours * MICROS_PER_HOUR).withColumns(
        {
            "gap": F.col("micros") - F.lag("micros").over(slice_window),
            "before": F.lag("laeq").over(slice_window),
        }
    )
    is_fillable = F.col("gap").isin(
        [hours * MICROS_PER_HOUR for hours in range(2, max_hours + 1)]
    )
    steps = F.when(is_fillable, (F.col("gap") / MICROS_PER_HOUR).cast("int")).otherwise(
        1
    )
    exploded = (
        lagged.filter("is_own")
        .withColumn("steps", steps)
        .selectExpr("*", "explode(sequence(0, steps - 1)) back")
    )
    return exploded.selectExpr(
        "station_id",
        "ts_hour_kst - cast(back AS interval hour) AS ts_hour_kst",
        "if(back = 0, laeq, before + (laeq - before) * (steps - back) / steps) AS laeq",
        "back > 0 AS is_filled",
    )


def find_loud_episodes(
    hourly: DataFrame, threshold: float = 70, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours at or above ``threshold``. A missing or quieter hour ends the run."""
    loud_hours = hourly.filter(F.col("laeq") >= threshold).withColumns(
        wide_range_energies("laeq")
    )
    segments = slice_hours(loud_hours).select(
        "station_id",
        "slice",
        "micros",
        F.lit(0).alias("tiebreak"),
        F.col("ts_hour_kst").alias("first_hour"),
        F.col("ts_hour_kst").alias("last_hour"),
        *REFERENCE_LEVELS,
        F.struct(F.negative("laeq").alias("negated"), "ts_hour_kst").alias("peak"),
    )
    episodes = find_runs(
        segments,
        lambda prev, curr: curr("micros") - prev("last_micros") == MICROS_PER_HOUR,
        {
            "first_hour": F.min("first_hour"),
            "last_hour": F.max("last_hour"),
            **{name: F.sum(name) for name in REFERENCE_LEVELS},
            "peak": F.min("peak"),
        },
        min_hours,
    )
    return episodes.select(
        "station_id",
        "first_hour",
        "last_hour",
        F.col("n_rows").cast("int").alias("n_hours"),
        wide_range_decibels(lambda name: F.col(name) / F.col("n_rows")).alias("leq"),
        F.negative("peak.negated").alias("peak_laeq"),
        F.col("peak.ts_hour_kst").alias("peak_hour"),
    )


def _find_stuck_runs(
    sliced_readings: DataFrame, min_readings: int, position: Column
) -> DataFrame:
    """Find runs of identical levels, with the ``first`` and ``last`` value of ``position`` in each run."""
    segments = sliced_readings.select(
        "station_id",
        "slice",
        "micros",
        "db_level",
        position.alias("first"),
        "reading_id",
    )
    return find_runs(
        segments.withColumnRenamed("reading_id", "tiebreak").withColumn(
            "last", F.col("first")
        ),
        lambda prev, curr: curr("db_level") == prev("db_level"),
        {"first": F.min("first"), "last": F.max("last"), "db_level": F.max("db_level")},
        min_readings,
    )


def find_stuck_sensor_runs(
    readings: DataFrame, min_readings: int = 6, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Find runs of consecutive readings with exactly the same level, regardless of the time between them."""
    runs = _find_stuck_runs(
        slice_readings(readings, rows_per_slice), min_readings, F.col("ts_utc")
    )
    return runs.selectExpr(
        "station_id",
        "first AS first_ts",
        "last AS last_ts",
        "n_rows AS n_readings",
        "db_level",
    )


def find_bad_readings(
    readings: DataFrame,
    plausible_range: tuple[float, float],
    scratch: ScratchDir,
    min_readings: int = 6,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return bad readings with a ``reason``: ``implausible`` if outside the inclusive range, else ``stuck`` if in a run.

    Stuck runs are joined to readings on station, level and hour. Including the hour in the join key avoids
    skew from high-frequency loggers and runs that last months.
    """
    position = F.struct("ts_utc", "reading_id")
    join_key = ["station_id", "db_level", "hour"]

    def to_epoch_hour(ts_col: str) -> Column:
        return F.floor(F.unix_seconds(ts_col) / 3600)

    runs = _find_stuck_runs(
        slice_readings(readings, rows_per_slice), min_readings, position
    )
    run_hours = runs.withColumn(
        "hour",
        F.explode(
            F.sequence(to_epoch_hour("first.ts_utc"), to_epoch_hour("last.ts_utc"))
        ),
    )
    joined = readings.withColumn("hour", to_epoch_hour("ts_utc")).join(
        scratch.keep(run_hours), join_key
    )
    stuck_readings = joined.filter(
        position.between(F.col("first"), F.col("last"))
    ).select(*readings.columns)
    is_plausible = F.col("db_level").between(*plausible_range)
    bad_readings = readings.filter(~is_plausible).unionByName(
        stuck_readings.filter(is_plausible)
    )
    return bad_readings.withColumn(
        "reason", F.when(is_plausible, "stuck").otherwise("implausible")
    )


def find_reading_gaps(
    readings: DataFrame, longer_than_s: int = 3600, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Find each station's outages: consecutive readings that are more than ``longer_than_s`` seconds apart.

    Each slice is first reduced to the endpoints of its gap-free runs, so only those enter the per-station window.
    """
    threshold_micros = longer_than_s * MICROS_PER_SECOND
    micros = F.col("micros")
    slice_window = Window.partitionBy("station_id", "slice").orderBy(
        "micros", "reading_id"
    )
    flagged = slice_readings(readings, rows_per_slice).withColumns(
        {
            "starts": F.coalesce(
                micros - F.lag("micros").over(slice_window) > threshold_micros,
                F.lit(True),
            ),
            "ends": F.coalesce(
                F.lead("micros").over(slice_window) - micros > threshold_micros,
                F.lit(True),
            ),
        }
    )
    station_window = Window.partitionBy("station_id").orderBy("micros", "reading_id")
    lagged = flagged.filter("starts OR ends").withColumns(
        {
            "before": F.lag("micros").over(station_window),
            "level_before": F.lag("db_level").over(station_window),
        }
    )
    return lagged.filter(
        F.col("starts") & (micros - F.col("before") > threshold_micros)
    ).selectExpr(
        "station_id",
        "timestamp_micros(before) AS gap_start",
        "timestamp_micros(micros) AS gap_end",
        f"(micros - before) div {MICROS_PER_SECOND} AS gap_seconds",
        "level_before",
        "db_level AS level_after",
    )
