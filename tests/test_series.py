"""Test that order-dependent operations return the same rows regardless of time series slice size."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sonolake import schemas
from sonolake.operators import quality, series
from sonolake.operators.numbering import number_rows, number_rows_within
from sonolake.operators.slices import slice_readings
from sonolake.plans import quality_sql
from sonolake.sources.folder import TableFolder
from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows, run_in_duckdb


@pytest.mark.parametrize("rows_per_slice", [1, 4])
def test_gaps_and_runs_are_independent_of_slice_size(
    spark, awkward_folder, rows_per_slice
):
    readings = TableFolder(spark, awkward_folder).readings
    gaps = series.find_reading_gaps(readings, rows_per_slice=rows_per_slice)
    runs = series.find_stuck_sensor_runs(readings, rows_per_slice=rows_per_slice)
    assert_same_rows(gaps, run_in_duckdb(awkward_folder, quality_sql.READING_GAPS))
    assert_same_rows(runs, run_in_duckdb(awkward_folder, quality_sql.STUCK_SENSOR_RUNS))


def test_stuck_sensor_runs_handle_frequent_readings_with_duplicate_timestamps(
    spark, awkward_folder
):
    rng = random.Random(3)
    start = datetime(2024, 1, 1, 22)
    rows = [
        (
            n,
            1,
            start + timedelta(seconds=rng.randrange(20_000)),
            60 + (rng.random() < 0.2),
        )
        for n in range(6000)
    ]
    readings = make_df(spark, schemas.READINGS, rows)
    expected = run_in_duckdb(
        awkward_folder, quality_sql.STUCK_SENSOR_RUNS, noise_reading=readings.toArrow()
    )
    assert_same_rows(
        series.find_stuck_sensor_runs(readings, rows_per_slice=20), expected
    )


def test_burst_is_split_into_slices_near_target_size(spark):
    burst = spark.range(50_000).select(
        F.lit(1).alias("station_id"), F.timestamp_millis("id").alias("ts_utc")
    )
    sizes = slice_readings(burst, rows_per_slice=1000).groupBy("slice").count()
    assert sizes.agg(F.max("count")).first()[0] <= 1001


def test_episodes_and_rolling_windows_can_span_multiple_slices(spark):
    start = datetime(2024, 1, 1)
    rows = [
        (1, start + timedelta(hours=n), 1, 70 + (n % 1000 == 900)) for n in range(2400)
    ]
    hourly = make_df(spark, schemas.HOURLY, rows)
    assert collect_sorted_rows(series.find_loud_episodes(hourly).drop("leq")) == [
        (1, "2024-01-01 00:00", "2024-04-09 23:00", 2400, 71, "2024-02-07 12:00")
    ]
    counts = collect_sorted_rows(
        series.rolling_leq(hourly, hours=2000), "ts_hour_kst", "n_hours"
    )
    assert [n_hours for _, n_hours in counts] == [min(n + 1, 2000) for n in range(2400)]


def test_only_short_whole_hour_gaps_are_interpolated(spark):
    levels = {"00:00": 60, "03:00": 66, "08:00": 50, "10:30": 40}
    hourly = make_df(
        spark,
        schemas.HOURLY,
        [(1, f"2024-01-01 {time}", 1, level) for time, level in levels.items()],
    )
    filled = series.fill_hourly_gaps(hourly).filter("is_filled")
    assert collect_sorted_rows(filled, "ts_hour_kst", "laeq") == [
        ("2024-01-01 01:00", 62),
        ("2024-01-01 02:00", 64),
    ]


@pytest.mark.parametrize("rows_per_window", [0, 20])
def test_correction_history_matches_sql_for_frequently_redelivered_dates(
    spark, awkward_folder, scratch, rows_per_window
):
    history = quality.correction_history(
        TableFolder(spark, awkward_folder).staged_readings, scratch, rows_per_window
    )
    assert_same_rows(
        history, run_in_duckdb(awkward_folder, quality_sql.CORRECTION_HISTORY)
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, scratch, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        spark.range(5000)
        .selectExpr("id * 7919 % 5000 AS place")
        .selectExpr("place", "int(place >= 4000) AS half")
    )
    numbered = number_rows(df, ["place"], "n", scratch, after=2**40)
    assert len(numbered.inputFiles()) == 8
    assert numbered.filter(F.col("n") == F.col("place") + 2**40 + 1).count() == 5000
    numbered_by_group = number_rows_within(df, ["half"], ["place"], "n", scratch)
    assert numbered_by_group.filter("n = place % 4000 + 1").count() == 5000
