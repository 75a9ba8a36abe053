"""Per-station report definitions, independent of the output file format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.functions.clock import HOUR_LABELS
from sonolake.operators import peaks
from sonolake.operators.joins import attach_station_names


@dataclass(frozen=True)
class Report:
    """A report's rows (including ``station_id``), output columns and sort order within each station."""

    name: str
    rows: DataFrame
    header: tuple[str, ...]
    order: tuple[str, ...]


def readings_report(readings: DataFrame) -> Report:
    """Build a report of readings in load order, with UTC wall-clock timestamps."""
    rows = readings.withColumns(
        {
            "ts_utc": clock.utc_wall_clock("ts_utc"),
            "src_month": clock.source_month("ts_utc"),
        }
    )
    return Report(
        "readings",
        rows,
        ("ts_utc", "db_level", "part_of_day", "src_month"),
        ("reading_id",),
    )


def hourly_report(hourly: DataFrame) -> Report:
    return Report(
        "hourly", hourly, ("ts_hour_kst", "n_samples", "laeq"), ("ts_hour_kst",)
    )


def daily_report(daily: DataFrame) -> Report:
    return Report("daily", daily, ("d_kst", "laeq_day", "laeq_night"), ("d_kst",))


def peaks_report(hourly: DataFrame) -> Report:
    """Build a report of each station's daily peaks by date, followed by its global peak."""
    rows = peaks.tagged_peaks(peaks.select_hourly_levels(hourly)).withColumnsRenamed(
        {"d_kst": "date", "hour_kst": "hour", "kind": "peak_type"}
    )
    return Report(
        "peaks", rows, ("date", "hour", "laeq", "peak_type"), ("peak_type", "date")
    )


def monthly_grids(
    stations: DataFrame, hourly: DataFrame, daily: DataFrame
) -> DataFrame:
    """Pivot levels to the publisher's wide format, with one row per registered station and date.

    Each row has ``h01`` to ``h24`` and the day and night levels. If an hour has several rows, the earliest is used.
    """
    key = ["station_id", "d_kst"]
    daily_columns = ["laeq_day", "laeq_night"]
    labelled_hours = hourly.selectExpr(
        "*", "date(ts_hour_kst) AS d_kst", "hour(ts_hour_kst) + 1 AS label"
    )
    agg_exprs = {
        f"h{label:02}": f"min_by(laeq, ts_hour_kst) FILTER (WHERE label = {label})"
        for label in HOUR_LABELS
    }
    agg_exprs |= {name: f"max({name})" for name in daily_columns}
    combined = labelled_hours.unionByName(
        daily.select(*key, *daily_columns), allowMissingColumns=True
    )
    pivoted = combined.groupBy(*key).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    return attach_station_names(pivoted, stations).select(*key, "name", *agg_exprs)
