"""Data quality checks across tables and across deliveries of the same readings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.functions.clock import HOUR_LABELS, LOCAL_ZONE
from sonolake.operators import levels
from sonolake.operators.integrity import has_null
from sonolake.operators.joins import repartition_by_key
from sonolake.operators.merges import filter_complete_rows, hint_hash_join
from sonolake.operators.numbering import number_rows_within
from sonolake.scratch import ScratchDir

_READING_KEY = ["station_name", "d_kst", "hour_label"]


def reconcile_daily_levels(
    daily: DataFrame,
    readings: DataFrame,
    tolerance_db: int | Decimal = 1,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return published minus computed day and night levels per station and date, with a reconciliation status."""
    computed = levels.daily_levels(readings, zone).selectExpr(
        "station_id",
        "d_kst",
        "laeq_day AS computed_day",
        "laeq_night AS computed_night",
        "true AS has_readings",
    )
    joined = daily.withColumn("is_published", F.lit(True)).join(
        computed, ["station_id", "d_kst"], "full"
    )
    day_diff = F.col("laeq_day") - F.col("computed_day")
    night_diff = F.col("laeq_night") - F.col("computed_night")
    max_abs_diff = F.greatest(F.abs(day_diff), F.abs(night_diff))
    status = (
        F.when(F.col("has_readings").isNull(), "no_readings")
        .when(F.col("is_published").isNull(), "not_published")
        .when(max_abs_diff.isNull(), "not_comparable")
        .when(max_abs_diff > tolerance_db, "differs")
        .otherwise("agrees")
    )
    return joined.select(
        "station_id",
        "d_kst",
        day_diff.alias("day_diff"),
        night_diff.alias("night_diff"),
        status.alias("status"),
    )


def hourly_rollup_drift(
    hourly: DataFrame, readings: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count the hourly rollups per station and date that are missing, orphaned (no readings), current or stale."""
    key = ["station_id", "d_kst"]
    recomputed = levels.aggregate_hours_by_date(readings, zone).withColumn(
        "n_hours", F.expr("size(array_remove(counts, 0))")
    )
    joined = hourly.withColumn("d_kst", F.to_date("ts_hour_kst")).join(
        recomputed, key, "full"
    )
    is_hour_aligned = (
        clock.wall_clock_micros("ts_hour_kst") % clock.MICROS_PER_HOUR == 0
    )
    with_hour = joined.withColumn(
        "hour", F.when(is_hour_aligned, F.hour("ts_hour_kst"))
    )
    compared = with_hour.withColumns(
        {
            "n": F.get("counts", "hour"),
            "diff": F.abs(F.col("laeq") - levels.leq_at_hour("hour")),
        }
    )
    n_with_readings = F.expr("count_if(n > 0)")
    n_current = F.expr("count_if(diff = 0 AND n_samples = n)")
    return compared.groupBy(*key).agg(
        (F.greatest(F.max("n_hours"), F.lit(0)) - n_with_readings).alias("n_missing"),
        (F.count("ts_hour_kst") - n_with_readings).alias("n_unbacked"),
        n_current.alias("n_current"),
        (n_with_readings - n_current).alias("n_stale"),
        F.max("diff").alias("max_abs_diff"),
    )


def station_coverage(
    stations: DataFrame,
    readings: DataFrame,
    scratch: ScratchDir,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Compute the fraction of hours in which each station reported, for every month that has any readings.

    Each date's hours are encoded as a 24-bit mask, so counting distinct hours needs no extra shuffle.
    """
    daily_counts = levels.reported_hour_masks(readings, zone).withColumn(
        "n_hours", F.bit_count("hour_mask")
    )
    monthly_counts = daily_counts.groupBy(
        "station_id", clock.month_start("d_kst").alias("month_start")
    ).agg(
        F.sum("n_hours").alias("n_hours"),
        F.count_if(F.col("n_hours") == 24).alias("n_full_days"),
    )
    reported = scratch.keep(monthly_counts)
    months = reported.agg(F.collect_set("month_start"))
    expected = stations.select("station_id", months.scalar().alias("months")).select(
        "station_id", F.explode("months").alias("month_start")
    )
    joined = expected.join(reported, ["station_id", "month_start"], "left").fillna(
        0, ["n_hours", "n_full_days"]
    )
    return joined.withColumn(
        "coverage", F.expr("n_hours / (24 * day(last_day(month_start)))")
    )


def staged_row_outcomes(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the staged rows per file that a merge can use, and those it silently drops, by reason.

    A dropped row counts under the first reason that applies: missing value, invalid hour label, unknown station.
    """
    has_valid_label = (
        F.col("hour_label").isin(*HOUR_LABELS)
        if "hour_label" in staged.columns
        else F.lit(True)
    )
    has_all_values = ~has_null(*staged.columns)
    counts_by_name = staged.groupBy("path", "station_name").agg(
        F.count_if(~has_all_values).alias("missing"),
        F.count_if(has_all_values & ~has_valid_label).alias("mislabelled"),
        F.count_if(has_all_values & has_valid_label).alias("complete"),
    )
    joined = counts_by_name.join(
        stations, F.col("station_name") == F.col("name"), "left"
    )
    return joined.groupBy("path").agg(
        F.expr("sum(if(name IS NULL, 0, complete)) AS n_usable"),
        F.sum("missing").alias("n_missing_value"),
        F.sum("mislabelled").alias("n_bad_hour_label"),
        F.expr("sum(if(name IS NULL, complete, 0)) AS n_unknown_station"),
    )


def correction_history(
    staged: DataFrame, scratch: ScratchDir, rows_per_window: int = 100_000
) -> DataFrame:
    """Return staged readings whose level differs from their previous version, with versions ordered by file path.

    Duplicates within a file resolve to the highest level. Skewed station-date groups, with more than
    ``rows_per_window`` rows, use distributed row numbering and a self-join instead of a window.
    """
    rows = filter_complete_rows(staged)
    station_date_key = _READING_KEY[:2]
    daily_counts = rows.groupBy(*station_date_key).count()
    is_skewed = F.col("count") > rows_per_window
    row_counts = dict(daily_counts.groupBy(is_skewed).sum("count").collect())
    n_unskewed = row_counts.get(False, 0)
    n_skewed = row_counts.get(True, 0)
    if not n_skewed:
        history = _history_by_window(rows, n_unskewed)
    else:
        skewed_keys = hint_hash_join(
            scratch.keep(daily_counts.filter(is_skewed)),
            n_skewed // (rows_per_window + 1),
        )
        history = _history_by_window(
            rows.join(skewed_keys, station_date_key, "anti"), n_unskewed
        )
        history = history.unionByName(
            _history_by_join(
                rows.join(skewed_keys, station_date_key, "semi"), n_skewed, scratch
            )
        )
    return history.filter("db_level != previous_level")


def _deduplicate_per_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_READING_KEY, "path").agg(F.max("db_level").alias("db_level"))


def _history_by_window(rows: DataFrame, n_rows: int) -> DataFrame:
    """Build the version history with a window. ``n_rows`` is doubled as both the aggregate and sort buffer rows."""
    version_window = Window.partitionBy(*_READING_KEY).orderBy("path")
    return _deduplicate_per_file(
        repartition_by_key(rows, *_READING_KEY, n_rows=2 * n_rows)
    ).select(
        *_READING_KEY,
        "path",
        F.row_number().over(version_window).alias("version_no"),
        "db_level",
        F.lag("path").over(version_window).alias("previous_path"),
        F.lag("db_level").over(version_window).alias("previous_level"),
    )


def _history_by_join(rows: DataFrame, n_rows: int, scratch: ScratchDir) -> DataFrame:
    versions = _deduplicate_per_file(
        repartition_by_key(rows, *_READING_KEY, "path", n_rows=n_rows)
    )
    numbered = number_rows_within(
        versions, _READING_KEY, ["path"], "version_no", scratch, n_rows
    )
    lagged = numbered.selectExpr(
        *_READING_KEY,
        "version_no + 1 AS version_no",
        "path AS previous_path",
        "db_level AS previous_level",
    )
    join_key = [*_READING_KEY, "version_no"]
    current, previous = (
        repartition_by_key(side, *join_key, n_rows=2 * n_rows)
        for side in (numbered, lagged)
    )
    return current.join(previous, join_key).withColumn(
        "version_no", F.col("version_no").cast("int")
    )
