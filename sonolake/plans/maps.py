"""Queries for map layers and station neighbour analysis.

Queries that write a layer take an ``output`` folder, which defaults to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonolake.jobs import publish
from sonolake.operators import layers, neighbours
from sonolake.scratch import ScratchDir
from sonolake.sinks.output import write_output
from sonolake.sources.folder import TableFolder


def station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's position and mean published day and night levels, ordered by station id."""
    tables = TableFolder(spark, folder)
    return layers.station_summary(tables.stations, tables.daily).orderBy("station_id")


def station_map_layers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write labelled markers, heatmap points and the network centre as JSON."""
    return publish.export_map_layers(
        TableFolder(spark, folder).snapshot(),
        output or ScratchDir(spark).new_path("map"),
    )


def loudness_grid(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate station density and loudness into 0.01-degree grid cells and write them as JSON."""
    tables = TableFolder(spark, folder)
    grid = layers.build_loudness_grid(tables.stations, tables.daily)
    return write_output(
        grid, output or ScratchDir(spark).new_path("map"), "loudness_grid", "json"
    )


def interpolated_level_surface(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Interpolate day levels to grid nodes within 1 km of a station and write them as JSON."""
    tables = TableFolder(spark, folder)
    surface = layers.interpolate_level_surface(tables.stations, tables.daily)
    return write_output(
        surface, output or ScratchDir(spark).new_path("map"), "level_surface", "json"
    )


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's three nearest neighbours within 2 km."""
    return neighbours.find_nearest_stations(
        TableFolder(spark, folder).stations, ScratchDir(spark)
    )


def neighbour_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation and mean absolute difference of hourly levels for station pairs within 500 m."""
    tables = TableFolder(spark, folder)
    return neighbours.neighbour_agreement(tables.stations, tables.hourly)


def loud_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of stations with a mean day level of at least 65 dB, linking those within 500 m."""
    tables = TableFolder(spark, folder)
    return neighbours.find_loud_zones(tables.stations, tables.daily, ScratchDir(spark))
