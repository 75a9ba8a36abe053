"""Queries that inspect incoming workbooks and sheets without loading them into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonolake.operators import layers, merges, sheet_checks, sheets
from sonolake.scratch import ScratchDir
from sonolake.sinks.output import write_output
from sonolake.sources import workbooks
from sonolake.sources.folder import TableFolder

# Detects the header by its day column, scans more rows for it, and accepts "late night" headers and US-format dates.
TRIAL_PROFILE = sheets.SheetProfile(
    header_words=("낮", "day", "Day"),
    date_words=("측정일",),
    night_headers=(*sheets.DEFAULT_PROFILE.night_headers, "심야"),
    header_rows=40,
    date_formats=("yyyy-M-d", "yyyy.M.d", "yyyy/M/d", "M/d/yyyy"),
)


def workbook_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in the drop folder and flag those a load would read."""
    return workbooks.build_inventory(TableFolder(spark, folder).workbooks)


def workbook_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the non-blank cells of every workbook and write read errors to ``unreadable_files``."""
    scratch = ScratchDir(spark)
    decoded = scratch.keep(
        workbooks.decode_workbooks(TableFolder(spark, folder).workbooks)
    )
    unreadable_files = (
        workbooks.get_file_statuses(decoded).select("path", "error").dropna()
    )
    write_output(
        unreadable_files, output or scratch.new_path("output"), "unreadable_files"
    )
    return workbooks.extract_sheet_cells(decoded)


def sheet_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Locate each sheet's header row and its date, hour, day and night columns."""
    return sheets.describe_layouts(TableFolder(spark, folder).sheet_rows)


def sheet_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting year and month declared in each sheet."""
    return sheets.sheet_periods(TableFolder(spark, folder).sheet_rows)


def parse_hourly_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the sheets into rows of station, date, hour label and level."""
    return sheets.extract_hourly_readings(TableFolder(spark, folder).sheet_rows)


def parse_day_night_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the published day and night levels for each date from the sheets."""
    return sheets.extract_day_night_levels(TableFolder(spark, folder).sheet_rows)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows each sheet and each file would contribute to a load."""
    sheet_rows = TableFolder(spark, folder).sheet_rows
    counts = sheet_checks.sheet_counts(sheet_rows, sheets.parse_sheets(sheet_rows))
    return sheet_checks.with_file_counts(ScratchDir(spark).keep(counts))


def validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's validation status, including the reason for any rejection."""
    return sheet_checks.validate_files(TableFolder(spark, folder).sheet_rows)


def rejected_cells(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the cells dropped during parsing to the ``rejected_cells`` quarantine table and read them back."""
    rejected = sheet_checks.find_rejected_cells(TableFolder(spark, folder).sheet_rows)
    return write_output(
        rejected, output or ScratchDir(spark).new_path("quarantine"), "rejected_cells"
    )


def misfiled_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose date falls outside the month in their sheet's title."""
    return sheet_checks.find_misfiled_dates(TableFolder(spark, folder).sheet_rows)


def parsing_profile_trial(
    spark: SparkSession, folder: str, trial: sheets.SheetProfile = TRIAL_PROFILE
) -> DataFrame:
    """Compare each sheet's parsing results under the ``trial`` profile and the default profile."""
    return sheet_checks.compare_profiles(TableFolder(spark, folder).sheet_rows, trial)


def sheets_to_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the map's day and night levels as they would be after merging the sheets from valid files."""
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    day_rows = scratch.keep(
        sheets.parse_sheets(tables.sheet_rows).drop("sheet", "slots")
    )
    rejected_files = sheet_checks.count_errors_by_file(day_rows).filter(
        "n_overflow + n_repeated_keys > 0"
    )
    valid_levels = (
        day_rows.join(scratch.keep(rejected_files), "path", "anti")
        .drop("labels", "n_overflow")
        .dropna()
    )
    latest_levels = merges.get_latest_rows(
        valid_levels, ["station_name", "d_kst"], ["path"]
    )
    return layers.summary_after_merge(tables.stations, tables.daily, latest_levels)
