"""Check the column expressions against hand-calculated values."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sonolake.functions import acoustics, cells, clock, geo
from tests.builders import make_df, collect_sorted_rows


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate an expression over column ``x`` and return a mapping from each input value to its result."""
    result_df = make_df(spark, f"n int, x {data_type}", enumerate(values)).select(
        "n", expression.alias("result")
    )
    return dict(
        zip(
            values,
            (result for _, result in collect_sorted_rows(result_df)),
            strict=True,
        )
    )


def test_energy_mean_is_dominated_by_louder_levels(spark):
    expected = {
        (70,): 70,
        (60, 70): 67.4036,
        (60, 70, None): 67.4036,
        (60, 70, 80): 75.682,
        (-10, 0): -2.5964,
    }
    expected |= {(0, 999.99): 996.9797, (None,): None}
    df = make_df(
        spark,
        "n int, x decimal(5,2)",
        [(n, x) for n, levels in enumerate(expected) for x in levels],
    )
    means = collect_sorted_rows(
        df.groupBy("n").agg(F.round(acoustics.energy_mean("x"), 4))
    )
    assert [mean for _, mean in means] == list(expected.values())


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.integers(-9990, 14000), min_size=1, max_size=30), st.integers(-50, 50)
)
def test_energy_mean_is_between_mean_and_max_and_shifts_with_input(
    spark, hundredths, shift
):
    levels = [value / 100 for value in hundredths]
    df = make_df(spark, "x decimal(5,2)", zip(levels))
    leq, shifted_leq = df.agg(
        acoustics.energy_mean("x"), acoustics.energy_mean(F.col("x") + shift)
    ).first()
    assert sum(levels) / len(levels) - 1e-9 <= leq <= max(levels) + 1e-9
    assert shifted_leq == pytest.approx(leq + shift, abs=1e-9)


def test_energy_conversion_round_trips_every_possible_reading(spark):
    levels_df = spark.range(-99_999, 100_000).select(
        "id", acoustics.from_hundredths("id").alias("x")
    )
    round_tripped = acoustics.round_level(
        acoustics.to_decibels(acoustics.to_energy("x"))
    )
    assert (
        levels_df.filter(
            round_tripped.eqNullSafe(F.col("x"))
            & (acoustics.to_hundredths("x") == F.col("id"))
        ).count()
        == 199_999
    )


def test_levels_are_rounded_half_away_from_zero(spark):
    expected = {
        70.125: 70.13,
        -70.125: -70.13,
        70.124: 70.12,
        0.0: 0,
        -0.004: 0,
        None: None,
        float("inf"): None,
    }
    assert (
        evaluate_expression(spark, acoustics.round_level("x"), "double", expected)
        == expected
    )


def test_cell_levels_are_rounded_half_to_even_as_doubles(spark):
    expected = {
        "70,5": 7050,
        "70.125": 7012,
        "64.115": 6411,
        "1e1": 1000,
        "+66": 6600,
        "64.": 6400,
        "　-.5\n": -50,
    }
    expected |= dict.fromkeys(
        [
            "-",
            "",
            None,
            "1,234.5",
            "nan",
            "inf",
            "Infinity",
            "7d",
            "7f",
            "0x10",
            "６０",
            "1e999",
        ]
    )
    assert (
        evaluate_expression(
            spark, cells.round_to_hundredths(cells.parse_level("x")), "string", expected
        )
        == expected
    )


def test_parse_hour_label(spark):
    expected = {"01": 1, "1.0": 1, "1.5": 2, "2.5": 2, " 24.5　": 24}
    expected |= dict.fromkeys(["0.5", "25", "1시", "1,0", "1e400", None])
    assert (
        evaluate_expression(spark, cells.parse_hour_label("x"), "string", expected)
        == expected
    )


def test_parse_date(spark):
    valid_dates = ["2025-1-5", "2025.01.05", "2025/01/05", "20250105"]
    valid_dates += ["2025-01-05 00:00:00", "\xa02025-01-05T9\nx", "20250105\n"]
    invalid_dates = ["2025-02-30", "평균", "45662", "2025", "2025-01", None]
    invalid_dates += ["2025-01/05", "202501055", "0000-01-05", "2025-01-05\tx"]
    expected = dict.fromkeys(valid_dates, "2025-01-05") | dict.fromkeys(invalid_dates)
    assert (
        evaluate_expression(spark, cells.parse_date("x"), "string", expected)
        == expected
    )


def test_clean_station_name(spark):
    expected = {
        "신촌(시간별)　": "신촌",
        "(시간별) A (시간별) b": "A  b",
        "Café\t": "Café",
        "(시간별)": "",
    }
    assert (
        evaluate_expression(spark, cells.clean_station_name("x"), "string", expected)
        == expected
    )


def test_whitespace_constant_is_consistent_with_regex(spark):
    characters = [chr(code) for code in range(1, 0xD800)]
    blank_df = make_df(spark, "x string", zip(characters)).filter(~cells.is_filled("x"))
    assert {character for (character,) in collect_sorted_rows(blank_df)} == set(
        cells.WHITE_SPACE
    )


@pytest.mark.parametrize("zone", ["Asia/Seoul", "Asia/Kolkata", "Europe/Berlin", "UTC"])
def test_local_hour_start_matches_zoneinfo(spark, zone):
    starts = [
        datetime(1969, 12, 31),
        datetime(1988, 5, 7),
        datetime(2024, 3, 10),
        datetime(2024, 10, 26),
    ]
    utc_times = [
        start + timedelta(minutes=47 * step, microseconds=-1)
        for start in starts
        for step in range(60)
    ]
    local_times = (
        utc_time.replace(tzinfo=UTC).astimezone(ZoneInfo(zone))
        for utc_time in utc_times
    )
    hours = evaluate_expression(
        spark, clock.local_hour_start("x", zone), "timestamp", utc_times
    )
    assert list(hours.values()) == [
        f"{local_time:%Y-%m-%d %H}:00" for local_time in local_times
    ]


def test_early_hours_on_first_of_month_map_to_previous_utc_month(spark):
    labels_df = make_df(
        spark,
        "d date, label int",
        [("2025-02-01", label) for label in (1, 6, 7, 9, 10, 21, 22)],
    )
    ts_utc = clock.local_to_utc("d", "label")
    result_df = labels_df.select(
        "label",
        ts_utc,
        clock.source_month(ts_utc),
        clock.part_of_day(F.col("label") - 1),
    )
    assert collect_sorted_rows(result_df) == [
        (1, "2025-01-31 15:00", "2025-01-01", "night"),
        (6, "2025-01-31 20:00", "2025-01-01", "night"),
        (7, "2025-01-31 21:00", "2025-01-01", "day"),
        (9, "2025-01-31 23:00", "2025-01-01", "day"),
        (10, "2025-02-01 00:00", "2025-02-01", "day"),
        (21, "2025-02-01 11:00", "2025-02-01", "day"),
        (22, "2025-02-01 12:00", "2025-02-01", "night"),
    ]


def test_utc_wall_clock_preserves_microseconds(spark):
    times = [
        "2024-03-10 02:30:00.000001",
        "1969-12-31 23:59:59.999999",
        "9999-12-31 23:59:59.999999",
    ]
    assert (
        list(
            evaluate_expression(
                spark, clock.utc_wall_clock("x"), "timestamp", times
            ).values()
        )
        == times
    )


def test_distances(spark):
    endpoints = [(0, 0, 0, 0), (179.5, 0, -179.5, 0), (0, 90, 0, -90)]
    pairs_df = make_df(spark, "a double, b double, c double, d double", endpoints)
    distances = [
        distance
        for (distance,) in collect_sorted_rows(
            pairs_df.select(geo.distance_m("a", "b", "c", "d"))
        )
    ]
    assert distances == pytest.approx([0, 111_194.93, 20_015_086.80], abs=0.01)
