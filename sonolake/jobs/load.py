"""Workbook ingestion: decode, parse and validate all files in one batch, then write stations, readings and levels.

There is no cross-table transaction. Instead, each write is idempotent and depends only on the input files and
the stored data, so an interrupted load can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.concurrency import run_concurrently
from sonolake.functions.clock import LOCAL_ZONE
from sonolake.jobs import stations, upserts
from sonolake.operators import merges, registry, sheet_checks, sheets
from sonolake.operators.day_rows import (
    to_readings,
    merge_latest_day_rows,
    count_latest_values_by_file,
)
from sonolake.operators.footprints import compute_footprint
from sonolake.operators.joins import resolve_station_ids
from sonolake.operators.numbering import number_rows
from sonolake.operators.sheets import DEFAULT_PROFILE, SheetProfile
from sonolake.scratch import ScratchDir
from sonolake.sources import workbooks
from sonolake.sources.drop_folder import read_folder_files
from sonolake.sources.store import Store

FILES_LOG = "loaded_files"
SHEETS_LOG = "loaded_sheets"
LEDGER_LOG = "file_ledger"

STATION_DATE_KEYS = ["station_name", "d_kst"]


@dataclass(frozen=True)
class LoadOptions:
    """Options for a workbook load.

    ``coordinates`` holds positions keyed by id for stations that are already registered. ``positions`` is keyed by
    name and also applies to stations registered by this load; for duplicate names, the highest ``survey_id`` takes
    precedence. ``profile`` describes the labels used in the sheets. ``refresh_all`` recomputes every hour that has
    readings instead of only the loaded hours. ``ledger`` also logs how many rows each file contributed after
    deduplication. ``as_of`` is the audit timestamp and defaults to the current time.
    """

    coordinates: DataFrame | None = None
    positions: DataFrame | None = None
    profile: SheetProfile = DEFAULT_PROFILE
    refresh_all: bool = False
    ledger: bool = False
    as_of: datetime | None = None
    zone: str = LOCAL_ZONE


def parse_and_validate_files(
    store: Store,
    files: DataFrame,
    scratch: ScratchDir,
    profile: SheetProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Return the day rows of files that pass validation. Every file and sheet is recorded in the store's logs."""
    decoded = scratch.keep(workbooks.decode_workbooks(files))
    sheet_rows = workbooks.sheet_rows(decoded)
    day_rows = scratch.keep(sheets.parse_sheets(sheet_rows, profile))

    def log_file_statuses() -> DataFrame:
        access_statuses = workbooks.get_file_statuses(decoded).withColumnRenamed(
            "status", "access"
        )
        validation_results = sheet_checks.determine_file_statuses(
            access_statuses, day_rows
        )
        status = F.expr("if(access = 'readable', status, access)")
        return store.log(
            FILES_LOG, validation_results.withColumn("status", status).drop("access")
        )

    def log_sheet_counts() -> None:
        store.log(SHEETS_LOG, sheet_checks.sheet_counts(sheet_rows, day_rows))

    file_statuses, _ = run_concurrently(
        store.spark, log_file_statuses, log_sheet_counts
    )
    return day_rows.join(
        file_statuses.filter("status != 'ok'").select("path"), "path", "anti"
    )


def register_day_row_stations(
    store: Store, latest_rows: DataFrame, scratch: ScratchDir, options: LoadOptions
) -> DataFrame:
    """Update the station registry and return the day rows with ``station_id`` and ``day_no`` added.

    The rows are materialised first; otherwise name extraction, range sampling and row numbering would each
    recompute the merge of corrections.
    """
    latest_rows = scratch.keep(latest_rows)

    def write_stations() -> None:
        if options.coordinates is not None:
            stations.update_coordinates(store, options.coordinates, scratch)
        stations.register_stations(
            store,
            registry.distinct_station_names(latest_rows),
            scratch,
            skip_orphans=True,
        )
        if options.positions is not None:
            stations.update_coordinates(store, options.positions, scratch, on="name")

    numbered_rows, _ = run_concurrently(
        store.spark,
        lambda: number_rows(latest_rows, STATION_DATE_KEYS, "day_no", scratch),
        write_stations,
    )
    return resolve_station_ids(numbered_rows, store.stations.rows())


def write_day_rows(
    store: Store, latest_rows: DataFrame, scratch: ScratchDir, options: LoadOptions
) -> Iterator[str]:
    """Write the result of ``merge_latest_day_rows`` to the store, yielding each table's name once it is written."""
    as_of = options.as_of or datetime.now(UTC)
    day_rows = register_day_row_stations(store, latest_rows, scratch, options)
    yield store.stations.spec.name

    readings = to_readings(day_rows, upserts.get_max_reading_id(store), options.zone)
    daily_levels = merges.with_audit_timestamps(
        day_rows.filter(F.col("laeq_day").isNotNull()), as_of
    )
    footprint = compute_footprint(readings, options.zone, daily_levels)
    store.readings.upsert(readings, ["reading_id"], footprint.reading_months)
    yield store.readings.spec.name

    def refresh_hourly_levels() -> None:
        if options.refresh_all:
            upserts.refresh_hourly(store, as_of=as_of, zone=options.zone)
        else:
            upserts.refresh_affected_hours(
                store, readings, as_of, options.zone, footprint
            )

    run_concurrently(
        store.spark,
        refresh_hourly_levels,
        lambda: store.daily.upsert(daily_levels, ["created_at"], footprint.day_months),
    )
    yield store.hourly.spec.name
    yield store.daily.spec.name


def write_ledger(
    store: Store,
    file_statuses: DataFrame,
    valid_rows: DataFrame,
    version_cols: Sequence[str],
) -> DataFrame:
    """Log each file's status and its hourly and daily row counts before and after deduplication."""
    input_counts = valid_rows.groupBy("path").agg(
        F.sum(F.size(F.array_compact("slots"))).alias("n_hourly"),
        F.count("laeq_day").alias("n_daily"),
    )
    counts = input_counts.join(
        count_latest_values_by_file(valid_rows, STATION_DATE_KEYS, version_cols),
        "path",
        "left",
    )
    return store.log(
        LEDGER_LOG,
        file_statuses.select("path", "status").join(counts, "path", "left").fillna(0),
    )


def run_load_steps(
    store: Store, files: DataFrame, options: LoadOptions | None = None
) -> Iterator[str]:
    """Load files, yielding each table's name once written. On key conflicts, the path that sorts last is used."""
    options = options or LoadOptions()
    with ScratchDir(store.spark) as scratch:
        valid_rows = parse_and_validate_files(store, files, scratch, options.profile)
        yield from write_day_rows(
            store,
            merge_latest_day_rows(valid_rows, STATION_DATE_KEYS, ["path"]),
            scratch,
            options,
        )
        if options.ledger:
            write_ledger(store, store.latest_log(FILES_LOG), valid_rows, ["path"])


def load_workbooks(
    store: Store, files: DataFrame, options: LoadOptions | None = None
) -> list[str]:
    """Load a DataFrame of workbook files into the store and return the names of the tables written."""
    return list(run_load_steps(store, files, options))


def load_folder(
    spark: SparkSession, folder: str, location: str, options: LoadOptions | None = None
) -> Store:
    """Load a folder of workbooks into the store at ``location``, creating the store if it does not exist."""
    store = Store(spark, location).create()
    load_workbooks(store, read_folder_files(spark, folder), options)
    return store
