"""Layer tables for a map client: markers, heatmap points, the map centre, a grid and an interpolated surface."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions import geo
from sonolake.functions.acoustics import mean_to_tenths, wide_range_energy_mean
from sonolake.functions.columns import evaluate_once
from sonolake.operators.registry import (
    filter_located_stations,
    with_station_coordinates,
)

# Marker pop-up template: the station's name, then its day, night and average level.
MARKER_LABEL = "<b>%s</b><br>🌞 Day: %s dB<br>🌙 Night: %s dB<br>📊 Average: %s dB"


def day_night_mean_aggs() -> list[Column]:
    """Return aggregate expressions for the arithmetic (not energy) means of the daily levels, as shown on the map."""
    return [
        mean_to_tenths(level_col).alias(level_col)
        for level_col in ("laeq_day", "laeq_night")
    ]


def station_summary(stations: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each station's coordinates and mean published levels; the levels are null for a station without any."""
    means = daily.groupBy("station_id").agg(*day_night_mean_aggs())
    return with_station_coordinates(stations).join(means, "station_id", "left")


def summary_after_merge(
    stations: DataFrame, daily: DataFrame, updates: DataFrame
) -> DataFrame:
    """Preview the mean levels by station name after upserting ``updates``, which has one row per name and date."""
    names = stations.select("station_id", F.col("name").alias("station_name"))
    stored = names.join(daily, "station_id", "left").select(
        "station_name", "d_kst", "laeq_day", "laeq_night"
    )
    unchanged = stored.join(updates, ["station_name", "d_kst"], "anti").withColumn(
        "is_loaded", F.lit(False)
    )
    merged = unchanged.unionByName(
        updates.select(*stored.columns, F.lit(True).alias("is_loaded"))
    )
    return merged.groupBy("station_name").agg(
        F.count("d_kst").alias("n_days"),
        F.count_if("is_loaded").alias("n_loaded"),
        *day_night_mean_aggs(),
    )


def network_center(stations: DataFrame) -> DataFrame:
    """Return a single row with the mean latitude and longitude of the stations."""
    return with_station_coordinates(stations).agg(
        F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon")
    )


def has_coordinates() -> Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def build_station_markers(summary: DataFrame) -> DataFrame:
    """Add the day-night mean, rounded half to even, and the marker label. Both are null if either level is null."""
    averaged = summary.withColumn(
        "laeq_avg",
        F.expr("cast(bround((laeq_day + laeq_night) / 2, 1) AS decimal(6,1))"),
    )
    label_values = (
        F.col(level_col).cast("string")
        for level_col in ("laeq_day", "laeq_night", "laeq_avg")
    )
    label = F.when(
        F.col("laeq_avg").isNotNull(),
        F.format_string(MARKER_LABEL, "name", *label_values),
    )
    return averaged.withColumn("label", label)


def build_heatmap_points(summary: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return a weighted point per station with coordinates. The default weight of 1 shows station density."""
    return summary.filter(has_coordinates()).select(
        "lat", "lon", (F.lit(1) if weight is None else weight).alias("weight")
    )


def build_loudness_grid(
    stations: DataFrame, daily: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute the station count and the day and night levels per grid cell, weighting located stations equally."""
    levels = daily.groupBy("station_id").agg(
        wide_range_energy_mean("laeq_day").alias("day"),
        wide_range_energy_mean("laeq_night").alias("night"),
    )
    return (
        filter_located_stations(stations)
        .join(levels, "station_id", "left")
        .groupBy(
            F.floor(F.col("lon") * cells_per_degree).cast("int").alias("cell_x"),
            F.floor(F.col("lat") * cells_per_degree).cast("int").alias("cell_y"),
        )
        .agg(
            F.count("*").alias("n_stations"),
            wide_range_energy_mean("day").alias("leq_day"),
            wide_range_energy_mean("night").alias("leq_night"),
        )
    )


def interpolate_level_surface(
    stations: DataFrame,
    daily: DataFrame,
    nodes_per_degree: int = 200,
    radius_m: float = 1000,
    min_distance_m: float = 10,
) -> DataFrame:
    """Interpolate mean day levels at grid nodes by inverse squared distance weighting. This is not an acoustic model.

    Each station location is exploded into the nodes within ``radius_m``, avoiding a cross join of nodes and stations.
    Distances are clamped to at least ``min_distance_m``.
    """
    means = (
        daily.groupBy("station_id")
        .agg(F.avg(F.col("laeq_day").cast("double")).alias("level"))
        .dropna()
    )
    points = (
        filter_located_stations(stations)
        .join(means, "station_id")
        .groupBy("lon", "lat")
        .agg(F.count("*").alias("n"), F.sum("level").alias("level_sum"))
    )
    node_lon = F.col("node_x") / nodes_per_degree
    node_lat = F.col("node_y") / nodes_per_degree
    nodes_in_radius = (
        _explode_nearby_grid_nodes(points, nodes_per_degree, radius_m)
        .withColumn(
            "distance", evaluate_once(geo.distance_m("lon", "lat", node_lon, node_lat))
        )
        .filter(F.col("distance") <= radius_m)
    )
    distance = F.greatest("distance", F.lit(min_distance_m))
    weight = 1 / (distance * distance)
    return nodes_in_radius.groupBy("node_x", "node_y").agg(
        F.sum("n").alias("n_stations"),
        (F.sum(weight * F.col("level_sum")) / F.sum(weight * F.col("n"))).alias(
            "level_day"
        ),
    )


def _explode_nearby_grid_nodes(
    points: DataFrame, nodes_per_degree: int, radius_m: float
) -> DataFrame:
    """Explode each point into the grid nodes in its radius's bounding box, which may span the date line or a pole."""

    def explode_axis(
        centre: Column, half_width: Column | float, max_degrees: int
    ) -> Column:
        first = F.ceil(
            F.greatest(centre - half_width, F.lit(-max_degrees)) * nodes_per_degree
        ).cast("int")
        last = F.floor(
            F.least(centre + half_width, F.lit(max_degrees)) * nodes_per_degree
        ).cast("int")
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    angle = (radius_m + 0.01) / geo.EARTH_RADIUS_M
    covers_pole = F.abs("lat") + math.degrees(angle) >= 90
    lon_delta = F.when(covers_pole, 180).otherwise(
        F.degrees(F.asin(math.sin(angle) / F.cos(F.radians("lat"))))
    )
    wrapped_lons = F.when(covers_pole, F.lit([0.0])).otherwise(
        F.expr("array(lon - 360, lon, lon + 360)")
    )
    return (
        points.withColumn("centre_lon", F.explode(wrapped_lons))
        .withColumn("node_x", explode_axis(F.col("centre_lon"), lon_delta, 180))
        .withColumn("node_y", explode_axis(F.col("lat"), math.degrees(angle), 90))
    )
