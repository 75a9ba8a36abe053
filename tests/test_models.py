"""Test the models on held-out accuracy or against a dense reference solution."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sonolake import schemas
from sonolake.models import (
    clusters,
    date_effects,
    forecast,
    night_levels,
    peak_causes,
    retractions,
)
from sonolake.plans import models, models_sql
from sonolake.sources.folder import TableFolder
from tests.builders import make_df, collect_sorted_rows
from tests.compare import assert_same_rows, run_in_duckdb
from tests.physical import record_execution

FEBRUARY = datetime(2024, 2, 1)


def error_ratio(estimates, label_col):
    """Return the ratio of the model's mean absolute error to the baseline's."""
    return estimates.selectExpr(
        f"avg(abs(predicted - {label_col})) / avg(abs(baseline - {label_col}))"
    ).first()[0]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (models.hourly_forecast, models_sql.FORECAST_BASELINES),
        (models.impute_night_levels, models_sql.NIGHT_BASELINES),
    ],
    ids=["forecast", "nights"],
)
def test_every_target_row_has_finite_prediction(spark, any_folder, query, sql):
    estimates = query(spark, any_folder).toArrow()
    assert np.isfinite(estimates["predicted"].to_numpy()).all()
    assert_same_rows(
        estimates.drop_columns("predicted"), run_in_duckdb(any_folder, sql)
    )


def test_models_outperform_baselines(spark, sample_folder):
    assert error_ratio(models.hourly_forecast(spark, sample_folder), "laeq") < 0.85
    assert (
        error_ratio(models.impute_night_levels(spark, sample_folder), "laeq_night")
        < 0.25
    )


def test_forecast_does_not_leak_future_data(spark, awkward_folder):
    hourly = TableFolder(spark, awkward_folder).hourly
    altered = hourly.withColumn(
        "laeq", F.expr("if(month(ts_hour_kst) = 1, laeq, 1.00)")
    )
    assert_same_rows(
        *(
            forecast.backtest(df, FEBRUARY).drop("laeq").toArrow()
            for df in (altered, hourly)
        )
    )


def test_forecast_falls_back_to_station_level_for_unseen_hour(spark):
    noon_rows = [
        (1, FEBRUARY - timedelta(days=n, hours=12), 1, 60 + (n == 0))
        for n in range(168)
    ]
    hourly = make_df(spark, schemas.HOURLY, [*noon_rows, (1, FEBRUARY, 1, 0)])
    [(baseline, predicted)] = collect_sorted_rows(
        forecast.backtest(hourly, FEBRUARY), "baseline", "predicted"
    )
    assert (baseline, predicted) == (61, pytest.approx(60, abs=0.1))


def test_night_imputation_does_not_leak_holdout_data(spark, awkward_folder):
    daily = TableFolder(spark, awkward_folder).daily
    altered = daily.withColumn(
        "laeq_night", F.expr("laeq_night + if(day(d_kst) % 5 = 0, 30, 0)")
    )
    estimates = (
        night_levels.impute_with_holdout(df).drop("laeq_night").toArrow()
        for df in (altered, daily)
    )
    assert_same_rows(*estimates)


def solve_dense_least_squares(rows):
    """Fit station levels by ordinary least squares, centering date effects at 0 in each connected component."""
    stations, station_idx = np.unique([row[0] for row in rows], return_inverse=True)
    dates, date_idx = np.unique([row[1] for row in rows], return_inverse=True)
    design = np.hstack(
        [np.eye(len(stations))[station_idx], np.eye(len(dates))[date_idx]]
    )
    solution = np.linalg.lstsq(design, np.array([row[2] for row in rows]), rcond=1e-10)[
        0
    ]
    connected = design.T @ design > 0
    for _ in range(10):
        connected = connected @ connected
    date_mask = connected[: len(stations), len(stations) :]
    return solution[: len(stations)] + date_mask @ solution[
        len(stations) :
    ] / date_mask.sum(axis=1)


def collect_adjusted_levels(result):
    return [
        level
        for _, level in collect_sorted_rows(result, "station_id", "adjusted_level")
    ]


def test_date_adjusted_levels_match_dense_solution(spark, any_folder):
    rows = collect_sorted_rows(
        TableFolder(spark, any_folder)
        .daily.select("station_id", "d_kst", "laeq_day")
        .dropna()
    )
    assert collect_adjusted_levels(
        models.date_adjusted_levels(spark, any_folder)
    ) == pytest.approx(solve_dense_least_squares(rows), abs=1e-8)


@pytest.mark.parametrize(("links", "block_side"), [(200, 1000), (200, 7), (5, 1)])
def test_date_effects_handle_chain_and_disconnected_components(
    spark, scratch, monkeypatch, links, block_side
):
    monkeypatch.setattr(date_effects, "_BLOCK_SIDE", block_side)
    rng = random.Random(6)
    edges = [(n, n + step) for n in range(links) for step in (0, 1)] + [
        (900, 900),
        (901, 901),
        (901, 902),
        (902, 902),
    ]
    rows = [
        (station, date(2020, 1, 1) + timedelta(day), rng.randint(5000, 8000) / 100)
        for station, day in edges
    ]
    result = date_effects.date_adjusted_levels(
        make_df(spark, schemas.DAILY, rows), scratch
    )
    assert collect_adjusted_levels(result) == pytest.approx(
        solve_dense_least_squares(rows), abs=1e-7
    )


def test_clusters_are_compact_and_assign_stations_to_nearest_centroid(
    spark, sample_folder, tmp_path
):
    members = (
        models.profile_clusters(spark, sample_folder, str(tmp_path))
        .toArrow()
        .sort_by("station_id")
    )
    profiles = (
        clusters.day_profiles(TableFolder(spark, sample_folder).readings)
        .toArrow()
        .sort_by("station_id")
    )
    points = np.array(profiles["profile"].to_pylist())
    labels = members["cluster"].to_numpy()
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert members["distance"].to_numpy() == pytest.approx(distances.min(axis=1))
    assert members["swing"].to_numpy() == pytest.approx(np.ptp(points, axis=1))
    assert (distances.min(axis=1) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4
    written = pq.read_table(tmp_path / "cluster_profiles").sort_by("cluster")
    assert np.array(written["mean_profile"].to_pylist()) == pytest.approx(centroids)


@pytest.mark.parametrize("bumps", [[3], [3, 9], [0.01, 0.02, 3, 900]])
def test_up_to_k_distinct_profiles_form_separate_clusters(spark, scratch, bumps):
    stations = [(bump, 50 + i * 1.37) for bump in bumps for i in range(5)]
    rows = [
        (0, station, FEBRUARY + timedelta(hours=hour), level + bump * (hour == 8))
        for station, (bump, level) in enumerate(stations)
        for hour in range(24)
    ]
    profiles = clusters.day_profiles(
        make_df(spark, schemas.READINGS, [*rows, (0, -1, FEBRUARY, 60)])
    )
    members = collect_sorted_rows(
        clusters.cluster_profiles(profiles, scratch).members, "cluster", "distance"
    )
    assert len({cluster for cluster, _ in members}) == len(bumps)
    assert [distance for _, distance in members] == pytest.approx(
        [0] * len(stations), abs=1e-9
    )


def make_readings_with_incidents(spark):
    """Return six weeks of hourly readings with synthetic events and faults, plus stations and ground-truth labels."""
    rng, causes, offsets_db = random.Random(8), {}, {}
    for day in range(42):
        for base_id in (0, 4, 8):
            station, hour, spike_db = (
                base_id + rng.randrange(3),
                day * 24 + rng.randrange(4, 18),
                rng.uniform(9, 20),
            )
            kind = rng.choice(["lasting", "shared", "spike", "spike", "stand-in"])
            if kind == "lasting":
                offsets_db |= {
                    (station, hour + n): spike_db * rng.uniform(0.5, 1)
                    for n in range(3)
                }
            elif kind == "shared":
                offsets_db |= {
                    (station, hour): spike_db,
                    (station + 1, hour): spike_db * rng.uniform(0.5, 0.9),
                }
            else:
                offsets_db[station, hour] = spike_db if kind == "spike" else 900
            cause = "event" if kind in ("lasting", "shared") else "fault"
            causes |= dict.fromkeys([(station, day), (station + 1, day)], cause)
    start = FEBRUARY - timedelta(hours=9)
    readings = [
        (
            0,
            n,
            start + timedelta(hours=hour),
            60 + hour % 24 / 4 + rng.gauss(0, 1.2) + offsets_db.get((n, hour), 0),
        )
        for n in range(12)
        for hour in range(42 * 24)
    ]
    stations = [(n, str(n), (127 + n * 0.002 + n // 4, 37.0)) for n in range(12)]
    labels = [
        (station, FEBRUARY.date() + timedelta(day), cause)
        for (station, day), cause in causes.items()
    ]
    return (
        make_df(spark, schemas.READINGS, readings),
        make_df(spark, schemas.STATIONS, stations),
        make_df(spark, "station_id bigint, d_kst date, true_cause string", labels),
    )


def test_peak_classifier_generalizes_to_held_out_incidents(spark, scratch):
    readings, stations, labels = make_readings_with_incidents(spark)

    def classify_and_join_labels(confirmed):
        peaks = peak_causes.classify_peaks(readings, stations, scratch, confirmed).peaks
        return scratch.keep(
            peaks.withColumn("d_kst", F.to_date("ts_hour_kst")).join(
                labels, ["station_id", "d_kst"]
            )
        )

    baseline = classify_and_join_labels(None)
    confirmed = baseline.filter("day(d_kst) % 2 = 0").withColumn(
        "is_fault", F.expr("true_cause = 'fault'")
    )
    for holdout in (
        baseline,
        classify_and_join_labels(confirmed).filter("day(d_kst) % 2 = 1"),
    ):
        n_peaks, accuracy = holdout.selectExpr(
            "count(*)", "avg(int(cause = true_cause))"
        ).first()
        assert n_peaks >= 10 and accuracy >= 0.9


def test_peak_classifier_shuffles_readings_twice_and_is_independent_of_partitioning(
    spark, scratch, set_conf
):
    readings, stations, _ = make_readings_with_incidents(spark)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

    def collect_fault_probabilities():
        peaks = peak_causes.classify_peaks(readings, stations, scratch).peaks
        return collect_sorted_rows(
            peaks, "station_id", "ts_hour_kst", "fault_probability"
        )

    with record_execution(spark) as execution:
        expected = collect_fault_probabilities()
    assert execution.rows_shuffled < 3 * readings.count()
    set_conf("spark.sql.shuffle.partitions", "3")
    assert collect_fault_probabilities() == expected


def test_peak_causes_are_unique_per_station_day(spark, any_folder):
    classes = models.peak_cause_classes(spark, any_folder)
    rows = collect_sorted_rows(
        classes, "station_id", "ts_hour_kst", "fault_probability", "cause"
    )
    assert len({(station, hour[:10]) for station, hour, *_ in rows}) == len(rows)
    assert all(0 <= probability <= 1 for _, _, probability, _ in rows)
    assert {cause for *_, cause in rows} == {"event", "fault"}


def test_peak_classifier_outperforms_rule_baseline_on_held_out_stations(
    spark, sample_folder, tmp_path
):
    models.peak_cause_classes(spark, sample_folder, str(tmp_path))
    (score,) = pq.read_table(tmp_path / "peak_cause_score").to_pylist()
    assert score["n_peaks"] >= 100 and score["accuracy"] > max(
        score["rule_accuracy"], 0.9
    )


def test_retraction_risk_ranks_retracted_readings_highest(spark, sample_folder):
    scored = models.retraction_risk(spark, sample_folder).toArrow()
    assert_same_rows(
        scored.drop_columns("risk"),
        run_in_duckdb(sample_folder, models_sql.READINGS_TO_SCORE),
    )
    ranked = scored.sort_by(
        [("risk", "descending"), ("station_id", "ascending"), ("ts_utc", "ascending")]
    ).to_pydict()
    n_retracted = sum(ranked["is_retracted"])
    assert (
        n_retracted >= 10
        and sum(ranked["is_retracted"][:n_retracted]) >= 0.75 * n_retracted
    )
    assert all(0 <= risk <= 1 for risk in ranked["risk"])


def test_recent_levels_use_only_preceding_messages_across_slices(spark):
    rng = random.Random(9)
    arrivals = sorted(
        FEBRUARY + timedelta(hours=rng.choice([0, 30, 200]) * rng.random() // 1)
        for _ in range(90)
    )
    feed = make_df(
        spark,
        schemas.FEED,
        [(n, 1, FEBRUARY, n, None, arrival) for n, arrival in enumerate(arrivals)],
    )
    actual = collect_sorted_rows(
        retractions.with_recent_levels(feed, rows_per_slice=3), "message_id", "recent"
    )
    assert actual == [
        (message_id, list(range(max(0, message_id - 5), message_id)))
        for message_id in range(90)
    ]


def test_single_class_training_data_falls_back_to_smoothed_rate(spark, scratch):
    messages = [
        (1, 1, "2024-01-01", 60),
        (2, 2, "2024-01-02", 90),
        (3, 2, "2024-01-02", 80),
    ]
    feed = make_df(
        spark,
        schemas.FEED,
        [(*message, None, f"2024-02-0{message[0]}") for message in messages],
    )
    scored = retractions.score_retraction_risk(feed, datetime(2024, 2, 2), scratch)
    assert collect_sorted_rows(scored) == [(2, "2024-01-02 00:00", 90, True, 1 / 3)]
