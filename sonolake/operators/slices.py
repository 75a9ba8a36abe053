"""Split each station's series into time slices, so that no window partition has to hold a whole station.

The data can be heavily skewed towards one logger. Order-dependent operations therefore run in parallel within
slices, and only rows at slice boundaries need a second pass per station.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sonolake.functions.clock import (
    LOCAL_ZONE,
    MICROS_PER_DAY,
    local_clock_hour,
    wall_clock_micros,
)
from sonolake.operators.joins import spread

ROWS_PER_SLICE = 1_000_000

CLOCK_HOUR_KEY = ["station_id", "clock_hour"]

# Split at most this many of the largest station-days, to bound the size of the broadcast table. Any
# other station-day holds less than 1/100,000 of all rows.
_MAX_SKEWED_DAYS = 100_000

_HOURLY_SLICE_MICROS = 32 * MICROS_PER_DAY

ColumnAccessor = Callable[[str], Column]


def slice_readings(
    readings: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add each reading's timestamp as ``micros`` and its ``slice``: one day, or part of one for skewed station-days."""
    with_micros = readings.withColumn("micros", F.unix_micros("ts_utc"))
    with_day = with_micros.withColumn("day", F.floor(F.unix_seconds("ts_utc") / 86400))
    skewed_days = (
        with_day.groupBy("station_id", "day")
        .agg(
            F.count("*").alias("n"),
            (F.max("micros") - F.min("micros") + 1).alias("span"),
        )
        .filter(F.col("n") > rows_per_slice)
        .orderBy(F.desc("n"), "station_id", "day")
        .limit(_MAX_SKEWED_DAYS)
        .select(
            "station_id",
            "day",
            F.ceil(F.col("span") / F.col("n") * rows_per_slice).alias("width"),
        )
    )
    slice_start = f"micros - pmod(pmod(micros, {MICROS_PER_DAY}), coalesce(width, {MICROS_PER_DAY}))"
    with_width = with_day.join(F.broadcast(skewed_days), ["station_id", "day"], "left")
    return with_width.withColumn("slice", F.expr(slice_start)).drop("day", "width")


def slice_hours(hourly: DataFrame, lookback_micros: int = 0) -> DataFrame:
    """Add each hourly row's timestamp as ``micros`` and assign it to a ``slice`` of about a month.

    With a lookback, a row is replicated into each later slice that starts within that interval of it. ``is_own``
    is false for these copies, which only provide context for window functions.
    """
    with_micros = hourly.withColumn("micros", wall_clock_micros("ts_hour_kst"))
    own_slice = F.floor(F.col("micros") / _HOURLY_SLICE_MICROS)
    if not lookback_micros:
        return with_micros.withColumn("slice", own_slice)
    last_slice = F.floor((F.col("micros") + lookback_micros) / _HOURLY_SLICE_MICROS)
    return with_micros.withColumn(
        "slice", F.explode(F.sequence(own_slice, last_slice))
    ).withColumn("is_own", F.col("slice") == own_slice)


def repartition_by_clock_hour(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the local ``clock_hour`` and repartition by ``CLOCK_HOUR_KEY``, unless the column already exists.

    Joins on that key, and any aggregations and windows within it, then share this one shuffle.
    """
    if "clock_hour" in readings.columns:
        return readings
    with_clock_hour = readings.withColumn(
        "clock_hour", local_clock_hour("ts_utc", zone)
    )
    return spread(with_clock_hour, *CLOCK_HOUR_KEY, n_rows=readings.count())


def find_runs(
    segments: DataFrame,
    continues_run: Callable[[ColumnAccessor, ColumnAccessor], Column],
    aggregates: Mapping[str, Column],
    min_rows: int,
) -> DataFrame:
    """Find each station's maximal runs of at least ``min_rows`` consecutive rows (gaps and islands).

    Each segment is a sliced row represented as a single-row run, with ``micros``, a ``tiebreak`` for equal
    timestamps, and a column for each of the ``aggregates`` used to merge segments. ``continues_run`` takes
    column accessors for an earlier and a later segment and returns whether the later one extends the run.

    The result has ``station_id``, ``n_rows`` and one column per aggregate.
    """
    agg_exprs = [
        F.min("micros").alias("micros"),
        F.max("last_micros").alias("last_micros"),
        F.sum("n_rows").alias("n_rows"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    ]
    has_min_rows = F.col("n_rows") >= min_rows

    def extends_previous(window: WindowSpec) -> Column:
        return F.coalesce(
            continues_run(lambda name: F.lag(name).over(window), F.col), F.lit(False)
        )

    def assign_run_id(window: WindowSpec, is_continuation: Column) -> Column:
        return F.count_if(~is_continuation).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    slice_window = Window.partitionBy("station_id", "slice").orderBy(
        "micros", "tiebreak"
    )
    adjacency_flags = {
        "extends": extends_previous(slice_window),
        "is_extended": continues_run(
            F.col, lambda name: F.lead(name).over(slice_window)
        ),
        "at_edge": F.lag("micros").over(slice_window).isNull()
        | F.lead("micros").over(slice_window).isNull(),
    }
    partial_runs = (
        segments.withColumns({"last_micros": F.col("micros"), "n_rows": F.lit(1)})
        .withColumns(adjacency_flags)
        .filter(F.expr("extends OR is_extended OR at_edge") | has_min_rows)
        .withColumn("run", assign_run_id(slice_window, F.col("extends")))
        .groupBy("station_id", "slice", F.col("run").alias("tiebreak"))
        .agg(F.max("at_edge").alias("at_edge"), *agg_exprs)
        .filter(F.col("at_edge") | has_min_rows)
    )

    # Merge runs at slice boundaries in one window per station. Interior runs are final and stay partitioned by slice.
    merge_window = Window.partitionBy("station_id", "inner_slice").orderBy(
        "slice", "tiebreak"
    )
    merged_run_id = assign_run_id(
        merge_window,
        extends_previous(merge_window)
        & (F.lag("slice").over(merge_window) != F.col("slice")),
    )
    return (
        partial_runs.withColumn(
            "inner_slice", F.when(~F.col("at_edge"), F.col("slice"))
        )
        .withColumn("run", merged_run_id)
        .groupBy("station_id", "inner_slice", "run")
        .agg(*agg_exprs)
        .filter(has_min_rows)
        .select("station_id", "n_rows", *aggregates)
    )
