"""A read-only folder of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonolake import filesystem, schemas
from sonolake.scratch import ScratchDir
from sonolake.session import configure
from sonolake.sources.store import Snapshot, Store

# Below this many bytes per core, a table has too few row groups to use every core.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 16 << 20


class TableFolder:
    """Reader for the stored tables and incoming data in a folder. Explicit schemas avoid inference from Parquet footers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    @property
    def stations(self) -> DataFrame:
        return self._read("stations", schemas.STATIONS)

    @property
    def readings(self) -> DataFrame:
        return self._read("noise_reading", schemas.READINGS)

    @property
    def hourly(self) -> DataFrame:
        return self._read("noise_level_h", schemas.HOURLY)

    @property
    def daily(self) -> DataFrame:
        return self._read("noise_level_d", schemas.DAILY)

    @property
    def workbooks(self) -> DataFrame:
        """Read the workbooks table, repartitioning it across cores if small, as decoding costs far more than reading."""
        files = self._read("workbooks", schemas.WORKBOOKS)
        n_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            filesystem.total_bytes(self.spark, self._path("workbooks"))
            < n_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
        )
        return files.repartition(n_cores, "path") if is_small else files

    @property
    def sheet_rows(self) -> DataFrame:
        return self._read("sheet_rows", schemas.SHEET_ROWS)

    @property
    def staged_readings(self) -> DataFrame:
        return self._read("staged_readings", schemas.STAGED_READINGS)

    @property
    def staged_day_night(self) -> DataFrame:
        return self._read("staged_day_night", schemas.STAGED_DAY_NIGHT)

    @property
    def staged_hour_levels(self) -> DataFrame:
        return self._read("staged_hour_levels", schemas.STAGED_HOUR_LEVELS)

    @property
    def feed(self) -> DataFrame:
        return self._read("reading_feed", schemas.FEED)

    @property
    def coordinates(self) -> DataFrame:
        return self._read("station_coords", schemas.COORDINATES)

    @property
    def requests(self) -> DataFrame:
        return self._read("station_requests", schemas.REQUESTS)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.stations, self.readings, self.hourly, self.daily)

    def working_copy(self, scratch: ScratchDir) -> Store:
        """Return a store seeded from the stored tables that writes all changes to the scratch folder."""
        return Store(
            self.spark,
            scratch.new_path("store"),
            seed=lambda spec: self._read(spec.name, spec.schema),
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
