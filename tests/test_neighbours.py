"""Test spatial searches against brute force on dense clusters, chains, a pole and the antimeridian."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sonolake import schemas
from sonolake.operators import layers, neighbours, proximity
from sonolake.operators.components import connected_components
from sonolake.plans import maps_sql
from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows, run_in_duckdb

DEGREES_PER_M = 180 / math.pi / 6_371_000


def make_station_network(spark, points):
    """Build station and daily-level DataFrames for loud stations at the given points, with shuffled IDs."""
    ids = random.Random(1).sample(range(len(points)), len(points))
    stations = make_df(
        spark,
        schemas.STATIONS,
        [(n, str(n), point) for n, point in zip(ids, points, strict=True)],
    )
    return stations, make_df(
        spark, schemas.DAILY, [(n, "2024-01-01", 65 + n % 9) for n in ids]
    )


def brute_force(folder, sql, stations, daily):
    return run_in_duckdb(
        folder, sql, stations=stations.toArrow(), noise_level_d=daily.toArrow()
    )


def make_point_cluster(rng, lon, lat, width_m, count):
    width_deg = width_m * DEGREES_PER_M
    return [
        (lon + rng.random() * width_deg, lat + rng.random() * width_deg)
        for _ in range(count)
    ]


def test_nearest_stations_match_brute_force_in_and_near_dense_clusters(
    spark, awkward_folder, scratch
):
    rng = random.Random(5)
    points = [
        *make_point_cluster(rng, 127, 37, 8000, 60),
        *make_point_cluster(rng, 127.03, 37.03, 30, 300),
        *make_point_cluster(rng, 127.04, 37.03, 0.01, 40),
        *make_point_cluster(rng, 127.05, 37.03, 1e-6, 40),
        *[(127.06, 37.03)] * 200,
        *[(rng.uniform(-180, 180), rng.choice([90, 89.995])) for _ in range(20)],
        *[(180.0, 0.0), (-180.0, 0.0), (-179.99, 0.0), (0.0, 0.0), (-0.0, 0.0)],
    ]
    stations, daily = make_station_network(spark, points)
    expected = brute_force(awkward_folder, maps_sql.NEAREST_STATIONS, stations, daily)
    assert_same_rows(
        neighbours.find_nearest_stations(stations, scratch), expected, tolerance=1e-7
    )


def test_nearest_neighbour_search_prunes_candidates_in_dense_cluster(spark, scratch):
    points = make_df(
        spark,
        "lon double, lat double",
        make_point_cluster(random.Random(2), 127, 37, 300, 5000),
    )
    assert (
        proximity.find_nearest_candidates(points, points, 4, 2000, scratch).count()
        < 100 * 5000
    )


@pytest.mark.parametrize(("apart_m", "n_zones"), [(499.9, 1), (500.1, 2)])
def test_dense_parallel_streets_form_one_zone_only_within_radius(
    spark, awkward_folder, scratch, apart_m, n_zones
):
    def make_street_points(offset_m):
        along_m = [rng.uniform(0, 400) for _ in range(300)]
        return [
            (
                (t + offset_m) / 2**0.5 * DEGREES_PER_M,
                (t - offset_m) / 2**0.5 * DEGREES_PER_M,
            )
            for t in along_m
        ]

    rng = random.Random(4)
    stations, daily = make_station_network(
        spark, make_street_points(0) + make_street_points(apart_m)
    )
    zones = neighbours.find_loud_zones(stations, daily, scratch).toArrow()
    assert len(zones["zone_id"].unique()) == n_zones
    assert_same_rows(
        zones, brute_force(awkward_folder, maps_sql.LOUD_ZONES, stations, daily)
    )


def test_single_pair_within_radius_connects_dense_clusters(spark, scratch):
    def repeat_point(east_m, north_m, count):
        return [(east_m * DEGREES_PER_M, north_m * DEGREES_PER_M)] * count

    points = [
        *repeat_point(10, 10, 50),
        *repeat_point(100, 100, 1),
        *repeat_point(10, 280, 50),
        *repeat_point(599, 100, 1),
        *repeat_point(800, 10, 50),
    ]
    zones = neighbours.find_loud_zones(
        *make_station_network(spark, [*points, *repeat_point(1301, 10, 50)]), scratch
    )
    assert collect_sorted_rows(zones.select("zone_size").distinct()) == [(50,), (152,)]


@pytest.mark.parametrize(("beyond_m", "n_groups"), [(-5e-8, 1), (5e-8, 2)])
def test_clustering_uses_great_circle_distance_at_radius_boundary(
    spark, scratch, beyond_m, n_groups
):
    offsets_m = [-step * 1e-8 for step in range(40)] + [
        500 + beyond_m + step * 1e-8 for step in range(40)
    ]
    points = [
        (point_id, 127.0, 37 + math.degrees(north_m / 6_371_000))
        for point_id, north_m in enumerate(offsets_m)
    ]
    grouped = proximity.cluster_by_distance(
        make_df(spark, "point_id bigint, lon double, lat double", points), 500, scratch
    )
    assert grouped.select("group").distinct().count() == n_groups


def test_loud_zone_can_cross_antimeridian(spark, scratch):
    points = [
        ((179 + step * 450 * DEGREES_PER_M + 180) % 360 - 180, 0.0)
        for step in range(600)
    ]
    zones = neighbours.find_loud_zones(*make_station_network(spark, points), scratch)
    assert collect_sorted_rows(zones.select("zone_id", "zone_size").distinct()) == [
        (0, 600)
    ]


def test_interpolated_surface_wraps_around_antimeridian_and_pole(spark, awkward_folder):
    stations, daily = make_station_network(
        spark, [(180.0, 1.0), (-179.998, 1.0), (20.0, -89.999), (179.9, 89.9)]
    )
    expected = brute_force(
        awkward_folder, maps_sql.INTERPOLATED_LEVEL_SURFACE, stations, daily
    )
    assert_same_rows(layers.interpolate_level_surface(stations, daily), expected)


def test_connected_components_of_chains_and_star_across_partitions(
    spark, scratch, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    chain_edges = (
        spark.range(3000)
        .filter("id % 1000 != 999")
        .selectExpr("id AS a", "id + 1 AS b")
    )
    star_edges = spark.range(3001, 4000).selectExpr("3000L AS a", "id AS b")
    labels = connected_components(
        chain_edges.union(star_edges).repartition(8, "b"), scratch
    )
    components = (
        labels.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(components) == [
        (start, start + 999, 1000) for start in range(0, 4000, 1000)
    ]
