"""Queries that run an end-to-end workbook load and read the results back from the store."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.jobs.load import LoadOptions, run_load_steps, load_workbooks
from sonolake.jobs.publish import write_map_layers
from sonolake.operators import integrity, registry, reports
from sonolake.operators.joins import attach_station_names
from sonolake.scratch import ScratchDir
from sonolake.sinks.reports import read_csv_report, write_report
from sonolake.sources.folder import TableFolder
from sonolake.sources.store import READINGS, Store
from sonolake.streaming.batches import replay
from sonolake.streaming.workbooks import load_arriving_workbooks


def _create_scratch_store(scratch: ScratchDir) -> Store:
    return Store(scratch.spark, scratch.new_path("store")).create()


def _with_station_name(df: DataFrame, store: Store) -> DataFrame:
    return attach_station_names(df, store.stations.rows()).withColumnRenamed(
        "name", "station_name"
    )


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the workbooks into a new store and return its readings."""
    store = _create_scratch_store(ScratchDir(spark))
    load_workbooks(store, TableFolder(spark, folder).workbooks)
    return _with_station_name(store.readings.read(), store).select(
        "station_name",
        "ts_utc",
        "station_id",
        "reading_id",
        "db_level",
        "part_of_day",
        "src_month",
    )


def ingest_workbooks_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the workbooks and new coordinates into a copy of the stored tables and return control totals."""
    tables = TableFolder(spark, folder)
    store = tables.working_copy(ScratchDir(spark))
    load_workbooks(
        store,
        tables.workbooks,
        LoadOptions(coordinates=tables.coordinates, refresh_all=True),
    )
    existing_stations = tables.stations.select(
        "station_id", F.lit(False).alias("is_new")
    )
    totals = integrity.control_totals(*store.snapshot())
    flagged = totals.join(existing_stations, "station_id", "left").fillna(
        {"is_new": True}
    )
    return flagged.select(
        F.col("name").alias("station_name"),
        "is_new",
        *totals.drop("station_id", "name").columns,
    )


def ingest_restart(
    spark: SparkSession, folder: str, stop_after: str = READINGS.name
) -> DataFrame:
    """Interrupt a load after writing table ``stop_after``, rerun it, and summarise the store by station and date."""
    files = TableFolder(spark, folder).workbooks
    interrupted_store = _create_scratch_store(ScratchDir(spark))
    with closing(run_load_steps(interrupted_store, files)) as steps:
        for written_table in steps:
            if written_table == stop_after:
                break
    store = Store(spark, interrupted_store.location).create()
    load_workbooks(store, files)

    join_keys = ["station_id", "d_kst"]
    readings = store.readings.rows().groupBy(
        "station_id", clock.local_date("ts_utc").alias("d_kst")
    )
    hourly = store.hourly.rows().groupBy(
        "station_id", F.to_date("ts_hour_kst").alias("d_kst")
    )
    daily_summary = (
        readings.agg(F.count("*").alias("n_readings"))
        .join(
            hourly.agg(F.count("*").alias("n_hours"), F.max("laeq").alias("max_laeq")),
            join_keys,
            "left",
        )
        .join(store.daily.rows(), join_keys, "full")
        .fillna(0, ["n_readings", "n_hours"])
    )
    return _with_station_name(daily_summary, store).select(
        "station_name",
        "d_kst",
        "n_readings",
        "n_hours",
        "max_laeq",
        "laeq_day",
        "laeq_night",
    )


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the workbooks in arrival order, restarting from the checkpoint between batches.

    Return the hourly levels joined to the day and night levels for the same date.
    """
    scratch = ScratchDir(spark)
    store = _create_scratch_store(scratch)
    checkpoint = scratch.new_path("checkpoint")
    workbooks = TableFolder(spark, folder).workbooks
    replay(
        workbooks,
        "modified_at",
        lambda files: load_arriving_workbooks(store, files, checkpoint),
        scratch,
    )
    hourly = store.hourly.rows().withColumn("d_kst", F.to_date("ts_hour_kst"))
    return _with_station_name(
        hourly.join(store.daily.rows(), ["station_id", "d_kst"], "left"), store
    ).select(
        "station_name", "ts_hour_kst", "n_samples", "laeq", "laeq_day", "laeq_night"
    )


def workbooks_to_peak_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the workbooks into a new store, write each station's peak report, and return the report rows."""
    scratch = ScratchDir(spark)
    store = _create_scratch_store(scratch)
    load_workbooks(store, TableFolder(spark, folder).workbooks)
    report = reports.peaks_report(store.hourly.rows())
    path = write_report(
        report, store.stations.rows(), output or scratch.new_path("reports"), "csv"
    )
    return read_csv_report(report, path).selectExpr(
        "name AS station_name",
        "peak_type AS kind",
        "date AS d_kst",
        "hour AS hour_kst",
        "laeq",
    )


def workbooks_to_station_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the workbooks, write the map layers, and return each station's marker with its row counts.

    The folder's ``stations`` table is used only to look up positions by name; higher ids are treated as newer.
    """
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    store = _create_scratch_store(scratch)
    positions = tables.stations.selectExpr(
        "station_id AS survey_id", "name", "geom.lon", "geom.lat"
    )
    load_workbooks(store, tables.workbooks, LoadOptions(positions=positions))
    snapshot = store.snapshot()
    markers, _, center = write_map_layers(snapshot, output or scratch.new_path("map"))
    counts = integrity.control_totals(*snapshot).select(
        "station_id", "n_readings", "n_days"
    )
    survey_flags = registry.apply_coordinates(
        snapshot.stations, positions, "name"
    ).select("station_id", "surveyed")
    return (
        markers.join(counts, "station_id")
        .join(survey_flags, "station_id")
        .select(
            F.col("name").alias("station_name"),
            F.col("surveyed").alias("positioned"),
            *(
                "lat",
                "lon",
                "n_readings",
                "n_days",
                "laeq_day",
                "laeq_night",
                "laeq_avg",
                "label",
            ),
            *(
                F.lit(degrees).cast("double").alias(name)
                for name, degrees in center.first().asDict().items()
            ),
        )
    )
