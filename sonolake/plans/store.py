"""Queries that initialize the store, upsert staged data into it or run SQL against it.

Each upsert runs on a working copy of the stored tables and returns what it wrote there.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.jobs import upserts
from sonolake.jobs.sql import run_sql
from sonolake.operators import integrity
from sonolake.operators.joins import union_all
from sonolake.operators.merges import split_by_periods
from sonolake.scratch import ScratchDir
from sonolake.sources.folder import TableFolder
from sonolake.sources.store import Store

AS_OF = datetime(2024, 4, 15, tzinfo=UTC)

LEVELS_BY_PART_OF_DAY = """
WITH readings AS (
    SELECT station_id, count(*) AS n_readings, 10 * log10(avg(power(10, double(db_level) / 10))) AS leq
    FROM noise_reading
    WHERE part_of_day = :part AND db_level >= :min_level
    GROUP BY station_id
),
hours AS (SELECT station_id, max(laeq) AS max_hourly FROM noise_level_h GROUP BY station_id),
nights AS (SELECT station_id, max(laeq_night) AS max_night FROM noise_level_d GROUP BY station_id)
SELECT station_id, name, coalesce(n_readings, 0) AS n_readings, leq, max_hourly, max_night
FROM stations
LEFT JOIN readings USING (station_id)
LEFT JOIN hours USING (station_id)
LEFT JOIN nights USING (station_id)
"""


def sql_query(
    spark: SparkSession, folder: str, part: str = "night", min_level: float = 30
) -> DataFrame:
    """Run a parameterized SQL query for each station's Leq in one part of the day and its maximum stored levels."""
    parameters = {"part": part, "min_level": min_level}
    return run_sql(
        TableFolder(spark, folder).snapshot(), LEVELS_BY_PART_OF_DAY, parameters
    )


def create_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create a store, load the stored tables into it, rerun ``create``, and count its rows by table and month."""
    store = Store(spark, ScratchDir(spark).new_path("store")).create()
    store.append(TableFolder(spark, folder).snapshot())
    store.create()
    return union_all(
        integrity.period_counts(
            table.spec.name,
            table.read(),
            None if table is store.stations else table.partition,
        )
        for table in store.tables
    )


def upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged readings, and return all readings, each labeled ``inserted``, ``updated`` or ``kept``."""
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    store = tables.working_copy(scratch)
    upserted = upserts.upsert_readings(store, tables.staged_readings, scratch)
    # Materialize the keys so Spark knows their size and can broadcast a small batch instead of shuffling the readings.
    incoming_keys = scratch.keep(
        upserted.selectExpr("station_id", "ts_utc", "reading_id AS offered_id")
    )
    outcome = F.expr(
        "CASE reading_id = offered_id WHEN true THEN 'inserted' WHEN false THEN 'updated' ELSE 'kept' END"
    )
    readings = store.readings.read().join(
        incoming_keys, ["station_id", "ts_utc"], "left"
    )
    return readings.withColumn("outcome", outcome).drop("offered_id")


def refresh_hourly(
    spark: SparkSession,
    folder: str,
    from_utc: datetime | None = datetime(2024, 1, 20, 0, 30, tzinfo=UTC),
    to_utc: datetime | None = datetime(2024, 2, 20, tzinfo=UTC),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Recompute the hourly levels for a time range, and return the full hourly table."""
    store = TableFolder(spark, folder).working_copy(ScratchDir(spark))
    upserts.refresh_hourly(store, from_utc, to_utc, as_of)
    return store.hourly.rows()


def refresh_touched_hours(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the staged readings, refresh only the affected hours, and return them with their previous levels."""
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    store = tables.working_copy(scratch)
    upserted = upserts.upsert_readings(store, tables.staged_readings, scratch)
    affected = scratch.keep(upserts.refresh_affected_hours(store, upserted, as_of))
    current, previous = (
        split_by_periods(hourly, affected)[0]
        for hourly in (store.hourly.rows(), tables.hourly)
    )
    refreshed = current.join(affected, affected.columns, "semi").drop(
        "created_at", "updated_at"
    )
    return refreshed.join(
        previous.selectExpr(*affected.columns, "laeq AS old_laeq"),
        affected.columns,
        "left",
    )


def upsert_day_night(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the staged day and night levels, and return the full daily table."""
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    store = tables.working_copy(scratch)
    upserts.upsert_day_night(store, tables.staged_day_night, scratch, as_of)
    return store.daily.rows()


def upsert_hourly_levels(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the staged pre-aggregated hourly levels, and return the full hourly table."""
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    store = tables.working_copy(scratch)
    upserts.upsert_hourly_levels(store, tables.staged_hour_levels, scratch, as_of)
    return store.hourly.rows()
