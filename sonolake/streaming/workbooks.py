"""Streaming ingestion of new and corrected workbooks into the store."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sonolake.concurrency import run_concurrently
from sonolake.functions import clock
from sonolake.jobs import load, upserts
from sonolake.jobs.load import STATION_DATE_KEYS, LoadOptions
from sonolake.operators import day_rows, merges
from sonolake.operators.footprints import compute_footprint
from sonolake.operators.joins import spread
from sonolake.scratch import ScratchDir
from sonolake.sources.drop_folder import (
    MAX_FILE_BYTES,
    write_manifests,
    stream_manifest_files,
)
from sonolake.sources.store import Store
from sonolake.sources.table import Partitioning, Table, TableSpec
from sonolake.streaming.batches import for_each_batch

_VERSION_COLUMNS = ["modified_at", "path"]

DELIVERED_DAYS = TableSpec(
    "delivered_days",
    "station_name string, d_kst date, modified_at timestamp, path string, slots array<int>, "
    "laeq_day decimal(6,2), laeq_night decimal(6,2)",
    tuple(STATION_DATE_KEYS),
    Partitioning("month_kst", lambda: clock.month_start("d_kst")),
)


def _write_store_changes(
    store: Store, latest_rows: DataFrame, scratch: ScratchDir, options: LoadOptions
) -> None:
    """Write day rows like ``load.write_day_rows``, but as deltas, without rewriting existing month partitions."""
    as_of = options.as_of or datetime.now(UTC)
    days = load.register_day_row_stations(store, latest_rows, scratch, options)
    readings = day_rows.to_readings(
        days, upserts.get_max_reading_id(store), options.zone
    )

    def write_readings_and_hours() -> None:
        store.readings.amend(readings)
        hourly_levels = upserts.aggregate_affected_hours(
            store, readings, compute_footprint(readings, options.zone), options.zone
        )
        store.hourly.amend(merges.with_audit_timestamps(hourly_levels, as_of))

    daily_levels = merges.with_audit_timestamps(
        days.filter(F.col("laeq_day").isNotNull()), as_of
    )
    run_concurrently(
        store.spark, write_readings_and_hours, lambda: store.daily.amend(daily_levels)
    )


def load_arriving_workbooks(
    store: Store,
    files: DataFrame,
    checkpoint: str,
    every: str | None = None,
    options: LoadOptions | None = None,
) -> StreamingQuery:
    """Load a stream of files, resolving key conflicts by latest ``modified_at``, then by greatest path.

    Valid day rows are also appended, with their source file, to a history table alongside the store's tables.
    The latest version of each key is selected from that history, so a late-arriving older file cannot overwrite
    a correction. There is no watermark, because corrections of any age must be applied.
    """
    history_table, options = (
        Table(store.spark, store.location, DELIVERED_DAYS),
        options or LoadOptions(),
    )

    def load_batch(batch: DataFrame, _batch_id: int, scratch: ScratchDir) -> None:
        valid_rows = load.parse_and_validate_files(
            store, batch, scratch, options.profile
        )
        history_table.append(
            valid_rows.join(batch.select("path", "modified_at"), "path")
        )
        versions = history_table.rows_near(valid_rows).join(
            valid_rows, STATION_DATE_KEYS, "semi"
        )
        _write_store_changes(
            store,
            day_rows.merge_latest_day_rows(
                versions, STATION_DATE_KEYS, _VERSION_COLUMNS
            ),
            scratch,
            options,
        )

    def deduplicate_by_path(batch: DataFrame) -> DataFrame:
        return merges.get_latest_rows(
            spread(batch.select(*_VERSION_COLUMNS, "content"), "path"),
            ["path"],
            ["modified_at"],
        )

    return for_each_batch(files, load_batch, checkpoint, every, deduplicate_by_path)


def watch_folder(
    store: Store,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    options: LoadOptions | None = None,
    files_per_batch: int = 10_000,
    max_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Load the files that are new or changed in a folder since the last call with this checkpoint.

    If ``every`` is an interval such as ``"5 minutes"``, poll the folder at that interval until the query is stopped.
    """
    spark = store.spark
    manifest_dir = f"{checkpoint}/manifests"
    write_manifests(spark, folder, manifest_dir, files_per_batch)
    files = stream_manifest_files(spark, folder, manifest_dir, max_bytes)
    query = load_arriving_workbooks(store, files, checkpoint, every, options)
    if every:
        poll_interval = spark.range(1).select(F.expr(f"INTERVAL '{every}'")).first()[0]
        while not query.awaitTermination(poll_interval.total_seconds()):
            write_manifests(spark, folder, manifest_dir, files_per_batch)
    query.awaitTermination()
    if options and options.ledger and store.has_log(load.FILES_LOG):
        file_statuses = merges.get_latest_rows(
            store.read_log(load.FILES_LOG), ["path"], ["run"]
        )
        load.write_ledger(
            store,
            file_statuses,
            Table(spark, store.location, DELIVERED_DAYS).rows().distinct(),
            _VERSION_COLUMNS,
        )
