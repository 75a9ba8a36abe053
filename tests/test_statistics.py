"""Test results that have no exact SQL equivalent against brute-force Python implementations."""

import math
import unicodedata
from collections import defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pytest

from sonolake import schemas
from sonolake.functions.cells import WHITE_SPACE
from sonolake.operators import distribution, trends
from sonolake.plans import stations, statistics, statistics_sql
from sonolake.sources.folder import TableFolder
from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows, run_in_duckdb


def sigma_clip(scaled_levels):
    while True:
        n, total = len(scaled_levels), sum(scaled_levels)
        sum_squares = sum((n * level - total) ** 2 for level in scaled_levels)
        inliers = [
            level
            for level in scaled_levels
            if n * (n * level - total) ** 2 <= 9 * sum_squares
        ]
        if len(inliers) == n:
            return inliers
        scaled_levels = inliers


def assert_clipped_as_by_brute_force(result, readings):
    by_station = defaultdict(list)
    for station, level in collect_sorted_rows(readings, "station_id", "db_level"):
        by_station[station].append(round(level * 100))
    expected = []
    for station, levels in by_station.items():
        inliers = sigma_clip(levels)
        leq = 10 * math.log10(
            sum(10 ** (level / 1000) for level in inliers) / len(inliers)
        )
        min_max = min(inliers) / 100, max(inliers) / 100
        expected.append(
            (station, len(levels), len(inliers), *min_max, pytest.approx(leq, abs=1e-9))
        )
    assert collect_sorted_rows(result) == expected


def test_sigma_clipping_matches_brute_force(spark, any_folder):
    readings = TableFolder(spark, any_folder).readings
    assert_clipped_as_by_brute_force(
        statistics.clipped_station_leq(spark, any_folder), readings
    )


def test_sigma_clipping_includes_three_sigma_boundary_and_iterates_to_convergence(
    spark,
):
    levels = {
        1: [60] * 9 + [70.1],
        2: [60] * 10 + [70.1],
        3: [0] * 12 + [0.01 * 4**n for n in range(9)],
        4: [-5],
    }
    readings = make_df(
        spark,
        "station_id bigint, db_level decimal(5,2)",
        [(s, x) for s in levels for x in levels[s]],
    )
    result = distribution.sigma_clipped_leq(readings)
    assert collect_sorted_rows(result, "station_id", "n_kept") == [
        (1, 10),
        (2, 10),
        (3, 12),
        (4, 1),
    ]
    assert_clipped_as_by_brute_force(result, readings)


def test_estimated_station_counts_are_within_tolerance(spark, any_folder):
    exact = spark.createDataFrame(
        run_in_duckdb(any_folder, statistics_sql.EXACT_ACTIVE_STATIONS)
    )
    for actual, expected in zip(
        collect_sorted_rows(statistics.active_stations(spark, any_folder)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.02)


def test_estimated_station_counts_are_within_tolerance_at_high_cardinality(spark):
    readings = spark.range(300_000).selectExpr(
        "id station_id", "timestamp_seconds(0) ts_utc", "id % 100 db_level"
    )
    for counts in collect_sorted_rows(
        distribution.estimate_active_stations(readings), "n_active", "n_loud"
    ):
        assert counts == pytest.approx((300_000, 75_000), rel=0.03)


def test_level_shift_detection_breaks_ties_by_earliest_date(spark):
    levels = [60.1] * 7 + [66.7] * 9 + [60.1] * 7
    daily = make_df(
        spark,
        schemas.DAILY,
        [(1, date(2024, 1, 1) + timedelta(n), level) for n, level in enumerate(levels)],
    )
    assert collect_sorted_rows(
        trends.detect_level_shifts(daily), "shift_date", "n_before", "n_after"
    ) == [("2024-01-08", 7, 16)]


def test_station_name_variants_match_brute_force(spark, any_folder):
    tables = TableFolder(spark, any_folder)
    ids_by_name = dict(collect_sorted_rows(tables.stations, "name", "station_id"))
    staged = (
        tables.staged_readings,
        tables.staged_day_night,
        tables.staged_hour_levels,
    )
    names = {
        name
        for df in staged
        for (name,) in collect_sorted_rows(
            df.select("station_name").dropna().distinct()
        )
    }
    groups = defaultdict(list)
    for name in names | set(ids_by_name):
        groups[
            "".join(
                c
                for c in unicodedata.normalize("NFKC", name).lower()
                if c not in WHITE_SPACE
            )
        ].append(name)
    expected = [
        {
            "name": name,
            "station_id": ids_by_name.get(name),
            "suggested_id": min(
                (ids_by_name[variant] for variant in group if variant in ids_by_name),
                default=None,
            ),
            "n_spellings": len(group),
        }
        for group in groups.values()
        for name in group
        if len(group) > 1
    ]
    actual = stations.station_name_variants(spark, any_folder).toArrow()
    assert expected
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))
