"""Queries that maintain the station registry. Each change is made on a working copy of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.jobs import stations
from sonolake.operators import registry
from sonolake.scratch import ScratchDir
from sonolake.sources.folder import TableFolder


def register_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Register new station names found in the staged readings and daily levels, and return the registry."""
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    store = tables.working_copy(scratch)
    names = registry.distinct_station_names(
        tables.staged_readings, tables.staged_day_night
    )
    new_stations = stations.register_stations(store, names, scratch).select(
        "station_id", F.lit(True).alias("is_new")
    )
    flagged_stations = (
        store.stations.rows()
        .join(new_stations, "station_id", "left")
        .fillna({"is_new": False})
    )
    return flagged_stations.select(
        "name", "station_id", "geom.lon", "geom.lat", "is_new"
    )


def update_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Update each station's coordinates from its latest valid survey, and return the registry."""
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    updated = stations.update_coordinates(
        tables.working_copy(scratch), tables.coordinates, scratch
    )
    return updated.select("station_id", "name", "geom.lon", "geom.lat", "surveyed")


def retire_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Process the station retirement requests, and return the outcome of each."""
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    return stations.retire_stations(
        tables.working_copy(scratch), tables.requests, scratch
    )


def rekey_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Process the station ID change requests, and return the outcome of each."""
    tables = TableFolder(spark, folder)
    scratch = ScratchDir(spark)
    return stations.rekey_stations(
        tables.working_copy(scratch), tables.requests, scratch
    )


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants among the registered and staged station names."""
    tables = TableFolder(spark, folder)
    names = registry.distinct_station_names(
        tables.staged_readings, tables.staged_day_night, tables.staged_hour_levels
    )
    return registry.find_name_variants(tables.stations, names, ScratchDir(spark))
