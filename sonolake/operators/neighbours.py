"""Spatial analysis of stations: nearest neighbours, agreement between neighbours and loud zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions.acoustics import to_hundredths
from sonolake.operators import proximity
from sonolake.operators.joins import join_aggregate, spread
from sonolake.operators.registry import filter_located_stations
from sonolake.operators.slices import slice_hours
from sonolake.scratch import ScratchDir

COORDINATE_COLUMNS = ["lon", "lat"]


def find_nearest_stations(
    stations: DataFrame, scratch: ScratchDir, k: int = 3, radius_m: float = 2000
) -> DataFrame:
    """Find each located station's ``k`` nearest neighbours within ``radius_m``.

    Neighbours are ranked by distance, rounded to the millimetre, then by id. The search runs once per distinct
    location. Among co-located stations, only the ``k + 1`` lowest ids can be selected as neighbours.
    """
    located = filter_located_stations(stations)
    k_with_self = k + 1
    id_window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy("station_id")
    eligible = located.withColumn("place", F.row_number().over(id_window)).filter(
        F.col("place") <= k_with_self
    )
    locations = eligible.filter("place = 1").select(*COORDINATE_COLUMNS)
    pairs = proximity.find_nearest_candidates(
        locations, eligible.drop("place"), k_with_self, radius_m, scratch
    )

    distance_window = Window.partitionBy(*COORDINATE_COLUMNS).orderBy(
        F.expr("floor(distance_m * 1000 + 0.5D)"), "other_station_id"
    )
    neighbour_struct = F.struct(
        "place", F.col("other_station_id").alias("neighbour_id"), "distance_m"
    )
    nearest = (
        pairs.withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= k_with_self)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.sort_array(F.collect_list(neighbour_struct)).alias("nearest"))
    )
    neighbours = F.expr(
        f"slice(filter(nearest, entry -> entry.neighbour_id != station_id), 1, {k})"
    )
    exploded = join_aggregate(located, nearest, COORDINATE_COLUMNS).select(
        "station_id", F.posexplode(neighbours).alias("index", "entry")
    )
    return exploded.selectExpr(
        "station_id", "index + 1 AS place", "entry.neighbour_id", "entry.distance_m"
    )


def neighbour_agreement(
    stations: DataFrame, hourly: DataFrame, radius_m: float = 500, min_hours: int = 48
) -> DataFrame:
    """Compute the mean absolute difference and correlation of nearby stations' levels over their shared hours.

    Hourly levels are packed into one row per station and month, so each pair joins a few rows, not one per hour.
    """
    reporting_stations = (
        hourly.groupBy("station_id").count().filter(F.col("count") >= min_hours)
    )
    candidates = filter_located_stations(stations).join(
        reporting_stations, "station_id", "semi"
    )
    pairs = (
        proximity.find_pairs_within_radius(candidates, candidates, radius_m)
        .filter("station_id < other_station_id")
        .selectExpr("station_id AS station_a", "other_station_id AS station_b")
    )
    levels_by_month = (
        slice_hours(hourly)
        .groupBy("station_id", "slice")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("micros", to_hundredths("laeq")))
            ).alias("levels")
        )
    )
    paired_levels = (
        spread(pairs, "station_a", "station_b")
        .join(levels_by_month.toDF("station_a", "slice", "levels_a"), "station_a")
        .join(
            levels_by_month.toDF("station_b", "slice", "levels_b"),
            ["station_b", "slice"],
        )
    )
    shared_hours = paired_levels.selectExpr(
        "station_a",
        "station_b",
        "inline(map_values(map_zip_with(levels_a, levels_b, (hour, a, b) -> named_struct('a', a, 'b', b))))",
    ).dropna()
    correlation = "if(min(a) < max(a) AND min(b) < max(b), covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b)), NULL)"
    pair_stats = shared_hours.groupBy("station_a", "station_b").agg(
        F.count("*").alias("n_hours"),
        F.expr("avg(abs(a - b)) / 100").alias("mean_abs_diff"),
        F.expr(correlation).alias("correlation"),
    )
    return pair_stats.filter(F.col("n_hours") >= min_hours)


def find_loud_zones(
    stations: DataFrame,
    daily: DataFrame,
    scratch: ScratchDir,
    threshold_db: float = 65,
    radius_m: float = 500,
) -> DataFrame:
    """Cluster located stations with a mean day level of at least ``threshold_db`` into zones.

    Stations within ``radius_m`` of each other are linked transitively. A zone's id is its lowest station id.
    """
    totals = daily.groupBy("station_id").agg(
        F.sum(to_hundredths("laeq_day")).alias("total"), F.count("laeq_day").alias("n")
    )
    loud_stations = totals.filter(
        F.col("total") >= F.col("n") * round(threshold_db * 100)
    )
    points = filter_located_stations(stations).join(loud_stations, "station_id")
    clustered = proximity.cluster_by_distance(
        points.selectExpr(
            "station_id AS point_id",
            *COORDINATE_COLUMNS,
            "total / (100 * n) AS mean_day",
        ),
        radius_m,
        scratch,
    )
    zones = clustered.groupBy("group").agg(
        F.min("point_id").alias("zone_id"), F.count("*").alias("zone_size")
    )
    return join_aggregate(clustered, zones, "group").selectExpr(
        "point_id AS station_id", "mean_day", "zone_id", "zone_size"
    )
