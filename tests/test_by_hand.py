"""Check each query against hand-calculated results, independently of its reference SQL.

The energy mean of 60 dB and 70 dB is 10 log10(5.5e6) = 67.4036, and halving the energy subtracts 3.0103 dB.
"""

import math
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from sonolake import schemas
from sonolake.plans import levels, maps, peaks, quality, sheets, statistics
from tests.builders import make_arrow_table, make_sheet_rows, collect_sorted_rows

TABLES = {
    "stations": ("stations", schemas.STATIONS),
    "readings": ("noise_reading", schemas.READINGS),
    "hourly": ("noise_level_h", schemas.HOURLY),
    "daily": ("noise_level_d", schemas.DAILY),
    "sheet_rows": ("sheet_rows", schemas.SHEET_ROWS),
    "staged_readings": ("staged_readings", schemas.STAGED_READINGS),
    "staged_hours": ("staged_hour_levels", schemas.STAGED_HOUR_LEVELS),
    "staged_days": ("staged_day_night", schemas.STAGED_DAY_NIGHT),
}
MONDAY = datetime(2025, 2, 3)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows, with all other tables empty, and round doubles to four decimal places."""

    def run_query(query, **tables):
        for arg_name, (table_name, schema) in TABLES.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(arg_name, [])),
                tmp_path / f"{table_name}.parquet",
            )
        rows = collect_sorted_rows(query(spark, str(tmp_path)))
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def make_local_readings(*readings):
    """Build reading rows from (station, Seoul local time, level) tuples, with a placeholder part of day."""
    return [
        (
            reading_id,
            station,
            datetime.fromisoformat(local_time) - timedelta(hours=9),
            level,
            "day",
        )
        for reading_id, (station, local_time, level) in enumerate(readings)
    ]


def make_hourly_rows(station, levels_by_hour):
    return [
        (station, MONDAY + timedelta(hours=hour), 1, level)
        for hour, level in levels_by_hour.items()
    ]


def test_daily_lden(run):
    hourly = make_hourly_rows(
        1, {6: 50, 7: 60, 18: 60, 19: 55, 22: 55, 23: 50, 24 + 7: 60, 24 + 8: 70}
    )
    assert run(levels.daily_lden, hourly=hourly) == [
        (1, "2025-02-03", 6, 60, 55, 50, 60),
        (1, "2025-02-04", 2, 67.4036, None, None, None),
    ]


def test_weekly_leq_from_hourly(run):
    hourly = [
        (1, "2025-02-02 23:00", 0, 50),
        (1, "2025-02-03 00:00", 8, 60),
        (1, "2025-02-09 23:00", None, 70),
    ]
    assert run(levels.weekly_leq_from_hourly, hourly=hourly) == [
        (1, "2025-01-27", 1, 1, 50, 50),
        (1, "2025-02-03", 2, 9, 67.4036, 63.0103),
    ]


def test_day_night_leq_totals(run):
    readings = make_local_readings(
        (1, "2025-01-31 20:59", 60),
        (1, "2025-02-01 05:59", 60),
        (1, "2025-02-01 06:00", 70),
    )
    assert run(levels.day_night_leq_totals, readings=readings) == [
        (1, "2025-01", "all", 1, 60, 60),
        (1, "2025-01", "day", 1, 60, 60),
        (1, "2025-02", "all", 2, 70, 67.4036),
        (1, "2025-02", "day", 1, 70, 70),
        (1, "2025-02", "night", 1, 60, 60),
        (1, "all", "all", 3, 70, 66.0206),
        (1, "all", "day", 2, 70, 67.4036),
        (1, "all", "night", 1, 60, 60),
    ]


def test_weekday_weekend_profile(run):
    saturday, sunday, monday = (f"2025-02-0{day} 00:30" for day in (1, 2, 3))
    readings = make_local_readings(
        (1, saturday, 60), (1, sunday, 70), (1, monday, 68), (1, "2025-01-31 23:30", 50)
    )
    assert run(levels.weekday_weekend_profile, readings=readings) == [
        (1, 0, 1, 2, 68, 67.4, -0.6),
        (1, 23, 1, 0, 50, None, None),
    ]


def test_loudest_stations(run):
    noon = "2025-02-01 12:00"
    readings = make_local_readings(
        *((n, noon, 67.4) for n in range(1, 12)),
        (12, noon, 60),
        (12, noon, 70),
        (13, noon, 68),
    )
    actual = run(
        levels.loudest_stations,
        readings=readings
        + make_local_readings((99, noon, 90), (12, "2025-02-01 00:00", 40)),
        stations=[(n, f"s{n}") for n in range(1, 14)],
    )
    assert actual == [
        ("2025-02-01", "day", 1, 13, "s13", 1, 68),
        *(("2025-02-01", "day", n + 1, n, f"s{n}", 1, 67.4) for n in range(1, 10)),
        ("2025-02-01", "night", 1, 12, "s12", 1, 40),
    ]


def test_station_and_network_percentiles(run):
    sorted_levels = [-5, 0, 50, 50, 52, 53, 54, 55, 56, 57, 90]
    station_readings = make_local_readings(
        *((1, "2025-02-01 00:10", level) for level in sorted_levels)
    )
    network_readings = make_local_readings(
        *(
            (station, "2025-02-01 00:10", level)
            for station, level in enumerate(sorted_levels)
        )
    )
    assert run(statistics.percentile_levels, readings=station_readings) == [
        (1, "2025-02-01", 11, 57, 53, 0)
    ]
    assert run(statistics.network_percentiles, readings=network_readings) == [
        ("2025-02-01", 0, 11, 57, 53, 0)
    ]


def test_hourly_outliers(run):
    series = [54.99, 59, 59, 60, 60, 60, 61, 61, 65, 65.01]
    hourly = [
        *make_hourly_rows(1, {24 * day: level for day, level in enumerate(series)}),
        *make_hourly_rows(1, {1: 99}),
    ]
    hourly += make_hourly_rows(2, {24 * day: 60 if day else 99 for day in range(10)})
    assert run(statistics.hourly_outliers, hourly=hourly) == [
        (1, "2025-02-03 00:00", 54.99, 60, 1, "quiet"),
        (1, "2025-02-12 00:00", 65.01, 60, 1, "loud"),
    ]


def test_monthly_change(run):
    daily = [
        (1, "2025-01-01", 60, 50),
        (1, "2025-01-31", 70, None),
        (1, "2025-02-01", 68),
        (1, "2025-04-01", 61, 51),
    ]
    assert run(statistics.monthly_change, daily=daily) == [
        (1, "2025-01-01", 67.4, 50, None, None),
        (1, "2025-02-01", 68, None, 0.6, None),
        (1, "2025-04-01", 61, 51, None, None),
    ]


def test_limit_exceedance(run):
    daily = [
        (1, "2025-01-01", 65, 55.01),
        (1, "2025-01-02", 66, 58),
        (1, "2025-01-03", 67),
        (1, "2025-02-01", 65, 55),
    ]
    assert run(statistics.limit_exceedance, daily=daily) == [
        (1, "2025-01-01", 3, 2, 2, 2, 1, 3),
        (1, "2025-02-01", 1, 0, 1, 0, 0, None),
    ]


def test_level_trends(run):
    residuals = {1: 1, 2: -2, 3: 1}
    daily = [
        (1, f"2025-01-{1 + day:02}", 60 + day / 10 + residuals.get(day, 0))
        for day in [*range(13), 20]
    ]
    daily += [(2, *rest) for _, *rest in daily[:13]]
    assert run(statistics.level_trends, daily=daily) == [
        (1, 14, "2025-01-01", 60, 62, 3)
    ]


def test_reconcile_daily_levels(run):
    readings = make_local_readings(
        *(
            (station, "2025-02-01 06:00", level)
            for station in (1, 2, 3, 4)
            for level in (60, 70)
        )
    )
    daily = [
        (1, "2025-02-01", 68.4, 50),
        (2, "2025-02-01", 66.39),
        (3, "2025-02-01", None, 50),
        (5, "2025-02-01", 60),
    ]
    assert [
        row[2:]
        for row in run(quality.reconcile_daily_levels, readings=readings, daily=daily)
    ] == [
        (1, None, "agrees"),
        (-1.01, None, "differs"),
        (None, None, "not_comparable"),
        (None, None, "not_published"),
        (None, None, "no_readings"),
    ]


def test_hourly_rollup_drift(run):
    readings = make_local_readings(
        *(
            (1, f"2025-02-01 0{hour}:30", level)
            for hour in range(4)
            for level in (60, 70)
        )
    )
    stored_rollups = {
        "01 00": (2, 67.4),
        "01 01": (None, 67.4),
        "01 02": (2, 65),
        "01 09": (1, 99),
        "02 00": (1, 60),
    }
    hourly = [
        (1, f"2025-02-{day_hour}:00", *values)
        for day_hour, values in stored_rollups.items()
    ]
    assert run(quality.hourly_rollup_drift, readings=readings, hourly=hourly) == [
        (1, "2025-02-01", 1, 1, 1, 2, 2.4),
        (1, "2025-02-02", 0, 1, 0, 0, None),
    ]


def test_station_coverage(run):
    times = [str(MONDAY + timedelta(minutes=30 * step)) for step in range(84)]
    readings = make_local_readings(
        *((1, time, 60) for time in times), (9, "2025-03-01 00:00", 60)
    )
    assert run(
        quality.station_coverage, readings=readings, stations=[(1, "a"), (2, "silent")]
    ) == [
        (1, "2025-02-01", 42, 1, 0.0625),
        (1, "2025-03-01", 0, 0, 0),
        (2, "2025-02-01", 0, 0, 0),
        (2, "2025-03-01", 0, 0, 0),
    ]


def test_peak_hour_distribution(run):
    hourly = make_hourly_rows(
        1, {8: 70, 18: 70, 24 + 8: 72, 48 + 8: 60, 48 + 18: 75, 72 + 18: 50, 96 + 3: 40}
    )
    assert run(peaks.peak_hour_distribution, hourly=hourly) == [
        (1, 3, 1, 40, 0.2, False),
        (1, 8, 2, 72, 0.4, True),
        (1, 18, 2, 75, 0.4, False),
    ]


def test_staged_row_outcomes(run):
    records = [("a", 1, 60), ("a", 24, 60), ("b", 25, None), ("b", 0, 60), ("A", 1, 60)]
    staged = [("f", name, "2025-02-01", label, level) for name, label, level in records]
    days = [("g", "a", "2025-02-01", 60, None)]
    assert run(
        quality.staged_row_outcomes,
        staged_readings=staged,
        staged_days=days,
        stations=[(1, "a")],
    ) == [
        ("staged_day_night", "g", 0, 1, 0, 0),
        ("staged_readings", "f", 2, 1, 1, 1),
    ]


def test_loudness_grid(run):
    points = [
        (127.001, 37.001),
        (127.009, 37.009),
        (127.005, 37.005),
        (-0.001, 0.001),
        (126.978, 37.5665),
    ]
    daily = [
        (0, "2025-02-01", 60, 50),
        (0, "2025-02-02", 60),
        (1, "2025-02-01", 70),
        (4, "2025-02-01", 99),
    ]
    assert run(
        maps.loudness_grid,
        stations=[(n, str(n), point) for n, point in enumerate(points)],
        daily=daily,
    ) == [
        (-1, 0, 1, None, None),
        (12700, 3700, 3, 67.4036, 50),
    ]


def test_neighbour_agreement(run):
    metres_north = {1: 0, 2: 499, 3: 998, 4: 1}
    stations = [
        (n, str(n), (127.0, 37 + math.degrees(offset_m / 6_371_000)))
        for n, offset_m in metres_north.items()
    ]
    levels_by_station = {1: [60, 62] * 24, 2: [65, 61] * 25, 3: [60] * 50, 4: [60] * 47}
    hourly = [
        row
        for station, series in levels_by_station.items()
        for row in make_hourly_rows(station, dict(enumerate(series)))
    ]
    assert run(maps.neighbour_agreement, stations=stations, hourly=hourly) == [
        (1, 2, 48, 3, -1),
        (2, 3, 50, 3, None),
    ]


def test_misfiled_dates(run):
    body = [
        ["측정일"],
        ["2025-02-28"],
        ["2025-03-01"],
        ["2024.2.1"],
        ["2025-02-30"],
        ["2025-03-01"],
    ]
    rows = make_sheet_rows(
        "f", {"titled": [["측정월 : 2025년 2월"], *body], "untitled": body}
    )
    assert run(sheets.misfiled_dates, sheet_rows=rows) == [
        ("f", "titled", 3, "2025-03-01", 2025, 2),
        ("f", "titled", 4, "2024-02-01", 2025, 2),
        ("f", "titled", 6, "2025-03-01", 2025, 2),
    ]


@pytest.mark.parametrize("top", [9999.99, 7505, 2605, -2595, -9989.99])
def test_energy_means_are_numerically_stable_at_extreme_levels(run, top):
    expected_mean = round(top - 2.5964, 4)
    daily = [(1, "2025-02-01", top, top), (1, "2025-02-02", top - 10, -9999.99)]
    hourly = make_hourly_rows(1, {6: top - 10, 7: top, 8: top - 10, 9: top})
    assert run(statistics.monthly_change, daily=daily)[0][2] == round(expected_mean, 2)
    assert (
        run(maps.loudness_grid, daily=daily, stations=[(1, "a", (1.0, 1.0))])[0][3]
        == expected_mean
    )
    assert run(levels.weekly_leq_from_hourly, hourly=hourly)[0][4:] == (
        expected_mean,
        expected_mean,
    )
    assert run(levels.rolling_24h_leq, hourly=hourly)[-1][3] == expected_mean
    assert (
        run(
            levels.daily_lden,
            hourly=make_hourly_rows(1, {6: top - 10, 7: top, 19: top - 5}),
        )[0][-1]
        == top
    )
    assert [episode[4] for episode in run(peaks.loud_episodes, hourly=hourly)] == [
        expected_mean
    ] * (top > 0)
