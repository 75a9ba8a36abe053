"""Queries that write reports and return the data read back from the files.

Each takes an ``output`` folder, which defaults to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.jobs import publish
from sonolake.operators import reports
from sonolake.operators.joins import union_all
from sonolake.scratch import ScratchDir
from sonolake.sinks.reports import count_xlsx_report, read_csv_report, write_report
from sonolake.sources.folder import TableFolder


def _export_as_csv(
    report: reports.Report, tables: TableFolder, output: str | None
) -> DataFrame:
    path = write_report(
        report,
        tables.stations,
        output or ScratchDir(tables.spark).new_path("reports"),
        "csv",
    )
    return read_csv_report(report, path)


def export_readings_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one CSV file per station with its readings in load order."""
    tables = TableFolder(spark, folder)
    return _export_as_csv(reports.readings_report(tables.readings), tables, output)


def export_hourly_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one CSV file per station with its stored hourly levels."""
    tables = TableFolder(spark, folder)
    return _export_as_csv(reports.hourly_report(tables.hourly), tables, output)


def export_daily_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one CSV file per station with its published day and night levels."""
    tables = TableFolder(spark, folder)
    return _export_as_csv(reports.daily_report(tables.daily), tables, output)


def export_peaks_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one CSV file per station with its daily peak hours followed by its all-time peak."""
    tables = TableFolder(spark, folder)
    exported = _export_as_csv(reports.peaks_report(tables.hourly), tables, output)
    return exported.withColumnsRenamed({"date": "d_kst", "hour": "hour_kst"})


def export_station_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all four reports as workbooks with one sheet per station and return each sheet's row count."""
    tables = TableFolder(spark, folder).snapshot()
    paths = publish.export_reports(
        tables, output or ScratchDir(spark).new_path("reports")
    )
    counts = union_all(
        count_xlsx_report(spark, path).withColumn("report", F.lit(name))
        for name, path in paths.items()
    )
    return counts.select("station_id", "report", "name", "n_rows")


def export_monthly_grids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the hourly and daily levels in the publisher's wide format, partitioned by month."""
    tables = TableFolder(spark, folder).snapshot()
    return publish.export_monthly_grids(
        tables, output or ScratchDir(spark).new_path("reports")
    )
