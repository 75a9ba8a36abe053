"""Storage for the station registry, the readings and the hourly and daily levels."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sonolake import filesystem, schemas
from sonolake.concurrency import run_concurrently
from sonolake.functions import clock
from sonolake.sources.table import (
    SINGLE_PARTITION,
    Partitioning,
    SeedLoader,
    SeededTable,
    Table,
    TableSpec,
)

STATIONS = TableSpec("stations", schemas.STATIONS, ("station_id",), SINGLE_PARTITION)
READINGS = TableSpec(
    "noise_reading",
    schemas.READINGS,
    ("station_id", "ts_utc"),
    Partitioning("src_month", lambda: clock.source_month("ts_utc")),
    retained=("reading_id",),
)
HOURLY = TableSpec(
    "noise_level_h",
    schemas.HOURLY,
    ("station_id", "ts_hour_kst"),
    Partitioning("month_kst", lambda: clock.month_start("ts_hour_kst")),
    retained=("created_at",),
)
DAILY = TableSpec(
    "noise_level_d",
    schemas.DAILY,
    ("station_id", "d_kst"),
    Partitioning("month_kst", lambda: clock.month_start("d_kst")),
    retained=("created_at",),
)
SPECS = (STATIONS, READINGS, HOURLY, DAILY)


class Snapshot(NamedTuple):
    """The four tables with point-in-time file listings, for read-only jobs."""

    stations: DataFrame
    readings: DataFrame
    hourly: DataFrame
    daily: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {spec.name: df for spec, df in zip(SPECS, self, strict=True)}


class Store:
    """The four tables under one location. All state is stored in files, so any session can open it."""

    def __init__(
        self, spark: SparkSession, location: str, seed: SeedLoader | None = None
    ):
        """Open a store. With a ``seed`` it is a working copy: each table is copied on first write."""
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        if seed is None:
            self.tables = [Table(spark, self.location, spec) for spec in SPECS]
        else:
            self.tables = [
                SeededTable(spark, self.location, spec, seed) for spec in SPECS
            ]
        self.stations, self.readings, self.hourly, self.daily = self.tables

    def create(self, database: str | None = None) -> Store:
        """Create the database and its typed tables if they do not exist. This is idempotent.

        The default database name is derived from a hash of the location.
        """
        database = (
            database
            or f"sonolake_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
            {"path": self.location},
        )
        for table in self.tables:
            table.create(database)
        return self

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.stations.path)

    def snapshot(self) -> Snapshot:
        return Snapshot(*(table.read() for table in self.tables))

    def append(self, snapshot: Snapshot) -> None:
        """Append a snapshot's rows unchanged to the four tables, e.g. when migrating from another database."""
        pairs = zip(self.tables, snapshot, strict=True)
        run_concurrently(
            self.spark, *(partial(table.append, df) for table, df in pairs)
        )

    def compact(self, months: Collection | None = None) -> None:
        """Compact the given months (default: all) of the readings and levels, re-sorting by station and time."""
        run_concurrently(
            self.spark,
            *(
                partial(table.compact, months)
                for table in (self.readings, self.hourly, self.daily)
            ),
        )

    def log(self, name: str, entries: DataFrame) -> DataFrame:
        """Append a job's entries, such as rejected files, to the named log and read them back."""
        path = f"{self._log_path(name)}/run={datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        entries.write.parquet(path)
        return self.spark.read.schema(entries.schema).parquet(path)

    def has_log(self, name: str) -> bool:
        return filesystem.exists(self.spark, self._log_path(name))

    def read_log(self, name: str) -> DataFrame:
        """Read the log entries of all runs; ``run`` is the UTC time at which each was logged."""
        return self.spark.read.parquet(self._log_path(name))

    def latest_log(self, name: str) -> DataFrame:
        """Read the log entries of the latest run."""
        runs = (
            run
            for run in filesystem.list_child_names(self.spark, self._log_path(name))
            if run.startswith("run=")
        )
        return self.spark.read.parquet(f"{self._log_path(name)}/{max(runs)}")

    def _log_path(self, name: str) -> str:
        return f"{self.location}/logs/{name}"
