"""Export spreadsheet reports, wide monthly grids and map layers from the store."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.concurrency import run_concurrently
from sonolake.functions import clock
from sonolake.operators import layers, reports
from sonolake.scratch import ScratchDir
from sonolake.sinks.output import write_output
from sonolake.sinks.reports import MAX_ROWS_PER_PAGE, write_report
from sonolake.sources.store import Snapshot


def export_reports(
    snapshot: Snapshot,
    folder: str,
    file_format: str = "xlsx",
    page_rows: int = MAX_ROWS_PER_PAGE,
) -> dict[str, str]:
    """Write the readings, hourly, daily and peaks reports from one snapshot and return their output folders."""
    write = partial(
        write_report,
        stations=snapshot.stations,
        folder=folder,
        file_format=file_format,
        page_rows=page_rows,
    )
    table_reports = (
        reports.readings_report(snapshot.readings),
        reports.hourly_report(snapshot.hourly),
        reports.daily_report(snapshot.daily),
    )
    peaks = reports.peaks_report(snapshot.hourly)
    spark = snapshot.stations.sparkSession
    with ScratchDir(spark) as scratch:
        write_steps = {report.name: partial(write, report) for report in table_reports}
        write_steps[peaks.name] = lambda: write(
            replace(peaks, rows=scratch.keep(peaks.rows))
        )
        return dict(
            zip(
                write_steps, run_concurrently(spark, *write_steps.values()), strict=True
            )
        )


def export_monthly_grids(
    snapshot: Snapshot, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the wide grids partitioned by month and return the written rows."""
    grids = reports.monthly_grids(snapshot.stations, snapshot.hourly, snapshot.daily)
    sort_cols = ("month", "station_id", "d_kst")
    partitioned_grids = grids.withColumn(
        "month", clock.month_start("d_kst")
    ).repartitionByRange(*sort_cols)
    sorted_grids = partitioned_grids.sortWithinPartitions(*sort_cols)
    return write_output(
        sorted_grids, folder, "monthly_grids", file_format, split_by="month"
    ).drop("month")


def write_map_layers(snapshot: Snapshot, folder: str) -> list[DataFrame]:
    """Write the markers, heatmap points and centre as JSON, then read back and return all three layers."""
    markers = layers.build_station_markers(
        layers.station_summary(snapshot.stations, snapshot.daily)
    )
    layers_by_name = {
        "markers": markers.filter(layers.has_coordinates()),
        "heat": layers.build_heatmap_points(markers),
        "center": layers.network_center(snapshot.stations),
    }
    write_steps = (
        partial(write_output, layer, folder, name, "json")
        for name, layer in layers_by_name.items()
    )
    return run_concurrently(markers.sparkSession, *write_steps)


def export_map_layers(snapshot: Snapshot, folder: str) -> DataFrame:
    """Write the map layers and return them combined as one row per station, including those without coordinates."""
    markers = layers.build_station_markers(
        layers.station_summary(snapshot.stations, snapshot.daily)
    )
    *_, center = write_map_layers(snapshot, folder)
    return markers.withColumns(
        {
            "heat_weight": F.when(layers.has_coordinates(), 1),
            **{
                name: F.lit(degrees).cast("double")
                for name, degrees in center.first().asDict().items()
            },
        }
    )
