"""Execution cost tests for write jobs: physical plans, Spark job counts and the cost of a single correction."""

import os
from datetime import datetime, timedelta

import pytest

from sonolake import schemas
from sonolake.jobs import load, publish, upserts
from sonolake.operators import footprints, joins, merges, quality, storage
from sonolake.operators.reports import readings_report
from sonolake.plans import loads, store, streams
from sonolake.sinks.reports import count_xlsx_report, read_csv_report, write_report
from sonolake.sources import table
from sonolake.sources.store import Snapshot, Store
from sonolake.streaming import feed, levels, sessions
from sonolake.streaming.workbooks import watch_folder
from tests.builders import make_arrow_table, make_df, collect_sorted_rows, make_workbook
from tests.physical import record_execution
from tests.streams import StreamHarness

START = datetime(2025, 2, 3)
FEW_STATIONS = 20


def make_readings(n_stations):
    station_hours = [
        (station, START + timedelta(hours=7 * step))
        for station in range(n_stations)
        for step in range(20)
    ]
    return [
        (reading_id, station, ts, 75, None)
        for reading_id, (station, ts) in enumerate(station_hours)
    ]


def upsert_feed(messages, location, checkpoint):
    target_store = Store(messages.sparkSession, location)
    if not target_store.exists():
        target_store.stations.append(
            make_df(
                target_store.spark,
                schemas.STATIONS,
                [(n, str(n)) for n in range(10 * FEW_STATIONS)],
            )
        )
    return feed.upsert_feed(target_store, messages, checkpoint)


@pytest.mark.parametrize(
    "job",
    [
        upsert_feed,
        feed.track_latest_readings,
        levels.track_peaks,
        levels.track_sliding_leq,
        sessions.track_loud_sessions,
    ],
)
def test_streaming_correction_write_count_is_independent_of_station_count(
    spark, tmp_path_factory, job
):
    rows_written = []
    for n_stations in (FEW_STATIONS, 10 * FEW_STATIONS):
        harness = StreamHarness(spark, tmp_path_factory.mktemp("feed"), job)
        harness.deliver(
            make_arrow_table(
                schemas.FEED,
                [(*reading, "2025-03-01") for reading in make_readings(n_stations)],
            )
        )
        with record_execution(spark) as metrics:
            harness.deliver(
                make_arrow_table(schemas.FEED, [(-1, 3, START, 71, None, "2025-03-02")])
            )
        metrics.assert_scalable()
        assert metrics.rows_shuffled < 100
        rows_written.append(metrics.rows_written)
    assert 0 < rows_written[0] == rows_written[1] < 20


def test_workbook_correction_write_count_is_independent_of_station_count(
    spark, tmp_path_factory
):
    grid = [
        ["측정일", 1, 2, "낮", "밤"],
        *([f"2025-02-{day}", 60, 61, 62, 63] for day in range(10, 20)),
    ]
    rows_written = []
    for n_stations in (FEW_STATIONS, 10 * FEW_STATIONS):
        folder, checkpoint, location = (
            tmp_path_factory.mktemp(name) for name in ("drop", "checkpoint", "store")
        )
        (folder / "all.xlsx").write_bytes(
            make_workbook(dict.fromkeys(map(str, range(n_stations)), grid))
        )
        os.utime(folder / "all.xlsx", (0, 0))
        watch_folder(Store(spark, str(location)), str(folder), str(checkpoint))
        (folder / "fix.xlsx").write_bytes(
            make_workbook({"3": [grid[0], ["2025-02-12", 70, None, 71, 72]]})
        )
        with record_execution(spark) as metrics:
            watch_folder(Store(spark, str(location)), str(folder), str(checkpoint))
        metrics.assert_scalable()
        rows_written.append(metrics.rows_written)
    assert 0 < rows_written[0] == rows_written[1] < 20


def test_incremental_refresh_shuffles_only_affected_hour(spark, tmp_path):
    target_store = Store(spark, str(tmp_path))
    target_store.readings.append(make_df(spark, schemas.READINGS, make_readings(200)))
    upserts.refresh_hourly(target_store, as_of=START)
    changed_df = make_df(
        spark, schemas.READINGS, [(-1, 3, START + timedelta(minutes=30), 85, None)]
    )
    target_store.readings.append(changed_df)
    with record_execution(spark) as metrics:
        upserts.refresh_affected_hours(target_store, changed_df)
    metrics.assert_scalable()
    assert metrics.rows_shuffled < 20
    assert collect_sorted_rows(
        target_store.hourly.rows().filter("n_samples > 1"), "station_id", "laeq"
    ) == [(3, 82.4)]


def test_upsert_above_broadcast_limit_shuffles_each_row_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "MAX_BROADCAST_KEYS", 0)
    readings_table = Store(spark, str(tmp_path)).readings
    existing_rows = [*make_readings(20), (400, 0, START, 76, "day")]
    readings_table.append(make_df(spark, schemas.READINGS, existing_rows))
    batch_df = make_df(
        spark,
        schemas.READINGS,
        [(500, 0, START, 60, None), (501, 20, START, 61, "day")],
    )
    with record_execution(spark) as metrics:
        readings_table.upsert(batch_df, ["reading_id"], {"2025-02-01": 2})
    assert metrics.rows_shuffled == len(existing_rows) + 2
    changed_rows = collect_sorted_rows(
        readings_table.rows().filter("db_level != 75"),
        "reading_id",
        "db_level",
        "part_of_day",
    )
    assert changed_rows == [(0, 60, None), (400, 60, None), (501, 61, "day")]
    assert readings_table.rows().count() == len(existing_rows) + 1


def test_initial_load_runs_at_most_forty_jobs(spark, sample_folder):
    with record_execution(spark) as metrics:
        loads.ingest_workbooks(spark, sample_folder)
    metrics.assert_scalable()
    assert metrics.jobs <= 40


@pytest.fixture
def small_tasks(monkeypatch, set_conf):
    """Disable auto-broadcast and lower limits so a few thousand rows need more than the session's shuffle partitions."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    set_conf("spark.sql.shuffle.partitions", "2")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def fast_logger(spark):
    """Return a skewed dataset of 100 stations and 6,000 readings, two thirds of them from the first station."""
    skewed_rows = [
        (10_000 + step, 0, START + timedelta(seconds=step + 1), 60, None)
        for step in range(4000)
    ]
    stations_df = make_df(
        spark,
        schemas.STATIONS,
        [(station_id, str(station_id)) for station_id in range(100)],
    )
    return stations_df, make_df(
        spark, schemas.READINGS, [*make_readings(100), *skewed_rows]
    )


def test_csv_report_bounds_rows_per_task_under_skew(
    spark, tmp_path, small_tasks, fast_logger
):
    stations_df, readings_df = fast_logger
    report = readings_report(readings_df)
    with record_execution(spark) as metrics:
        path = write_report(report, stations_df, str(tmp_path), "csv", page_rows=100)
    assert metrics.fullest_task(spark) < 2000
    assert collect_sorted_rows(
        read_csv_report(report, path).filter("station_id = 0"), "row_no"
    ) == [*zip(range(1, 4021))]


def test_workbook_reports_bound_rows_per_task_under_skew(
    spark, tmp_path, small_tasks, fast_logger
):
    snapshot = Snapshot(
        *fast_logger,
        make_df(spark, schemas.HOURLY, []),
        make_df(spark, schemas.DAILY, []),
    )
    with record_execution(spark) as metrics:
        paths = publish.export_reports(snapshot, str(tmp_path), page_rows=100)
    assert metrics.fullest_task(spark) < 2000
    assert collect_sorted_rows(
        count_xlsx_report(spark, paths["readings"]), "n_rows"
    ) == [(20,)] * 99 + [(4020,)]


@pytest.mark.parametrize("n_stations", [4, 16])
def test_full_workbooks_are_written_by_separate_tasks(
    spark, tmp_path, small_tasks, n_stations
):
    stations_df = make_df(
        spark,
        schemas.STATIONS,
        [(station_id, str(station_id)) for station_id in range(n_stations)],
    )
    readings = [
        (step, step % n_stations, START + timedelta(seconds=step), 60)
        for step in range(500 * n_stations)
    ]
    report = readings_report(make_df(spark, schemas.READINGS, readings))
    with record_execution(spark) as metrics:
        path = write_report(report, stations_df, str(tmp_path), page_rows=500)
    assert metrics.fullest_task(spark) == 501
    assert (
        collect_sorted_rows(count_xlsx_report(spark, path), "n_rows")
        == [(500,)] * n_stations
    )


@pytest.mark.parametrize("n_stations", [100, 1], ids=["spread", "crowded"])
def test_correction_history_parallelism_scales_with_row_count(
    spark, scratch, small_tasks, n_stations
):
    versions = [
        (station, version)
        for station in range(n_stations)
        for version in range(3000 // n_stations)
    ]
    staged = [
        (f"{version:04}", str(station), "2025-02-03", 1, 60 + version % 2)
        for station, version in versions
    ]
    with record_execution(spark) as metrics:
        history = collect_sorted_rows(
            quality.correction_history(
                make_df(spark, schemas.STAGED_READINGS, staged), scratch, 100
            )
        )
    assert len(history) == 3000 - n_stations
    assert metrics.fullest_task(spark) < 1000


def test_merge_on_read_of_large_change_set_shuffles_only_affected_days(
    spark, tmp_path, monkeypatch, small_tasks
):
    monkeypatch.setattr(table, "_FEW_CHANGED_BYTES", 0)
    readings_table = Store(spark, str(tmp_path)).readings
    readings_table.append(make_df(spark, schemas.READINGS, make_readings(200)))
    batch_df = make_df(
        spark,
        schemas.READINGS,
        [(5000, 3, START, 60, None), (5001, 200, START, 61, None)],
    )
    readings_table.amend(batch_df)
    readings_table.retract(
        make_df(spark, "station_id bigint, ts_utc timestamp", [(4, START)])
    )
    with record_execution(spark) as metrics:
        flagged_df = merges.flag_matching_rows(
            readings_table.rows(), batch_df.select(*readings_table.spec.key), "is_new"
        )
        rows = collect_sorted_rows(flagged_df, "reading_id", "db_level", "is_new")
    assert metrics.rows_shuffled < 200
    assert len(rows) == 4000 and [row for row in rows if row[1:] != (75, False)] == [
        (60, 60, True),
        (5001, 61, True),
    ]


@pytest.mark.parametrize(("max_keys", "n_reached"), [(3, 3), (2, 14), (1, 26), (0, 80)])
def test_split_by_periods_uses_finest_granularity_within_broadcast_limit(
    spark, monkeypatch, max_keys, n_reached
):
    monkeypatch.setattr(merges, "MAX_BROADCAST_KEYS", max_keys)
    schema = "station_id bigint, ts_utc timestamp"
    days = [START + timedelta(day, hours=12) for day in range(40)]
    existing_df = make_df(
        spark, schema, [(station, day) for station in (1, 2) for day in days]
    )
    keys_df = make_df(spark, schema, [(1, days[day]) for day in (0, 1, 8)])
    affected_rows, unaffected_rows = map(
        collect_sorted_rows, merges.split_by_periods(existing_df, keys_df)
    )
    assert len(affected_rows) == n_reached and set(collect_sorted_rows(keys_df)) <= set(
        affected_rows
    )
    assert sorted(affected_rows + unaffected_rows) == collect_sorted_rows(existing_df)


def test_large_correction_batch_shuffles_only_affected_days(
    spark, tmp_path, monkeypatch, small_tasks
):
    target_store = Store(spark, str(tmp_path))
    target_store.readings.append(make_df(spark, schemas.READINGS, make_readings(200)))
    upserts.refresh_hourly(target_store, as_of=START)
    for module in (table, footprints):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 1)
    batch_df = make_df(
        spark,
        schemas.READINGS,
        [(-1, 3, START + timedelta(minutes=30), 85), (-2, 150, START, 60)],
    )
    with record_execution(spark) as metrics:
        target_store.readings.upsert(batch_df, ["reading_id"])
        upserts.refresh_affected_hours(target_store, batch_df)
    assert metrics.rows_shuffled < 200
    hourly_rows = collect_sorted_rows(
        target_store.hourly.rows(), "station_id", "n_samples", "laeq"
    )
    assert len(hourly_rows) == 4000 and [
        row for row in hourly_rows if row[1:] != (1, 75)
    ] == [(3, 2, 82.4), (150, 1, 60)]
    assert target_store.readings.rows().count() == 4001


def test_compaction_and_row_numbering_shuffle_each_row_once_into_bounded_partitions(
    spark, tmp_path, small_tasks
):
    target_store = Store(spark, str(tmp_path))
    target_store.readings.append(
        make_df(spark, schemas.READINGS, make_readings(200)).repartition(3)
    )
    with record_execution(spark) as metrics:
        target_store.compact()
        numbered_rows = collect_sorted_rows(
            storage.number_stored_rows(*target_store.snapshot()[1:]),
            "reading_id",
            "row_no",
        )
    assert numbered_rows == [(reading_id, reading_id + 1) for reading_id in range(4000)]
    assert metrics.rows_shuffled < 4200 and metrics.fullest_task(spark) < 1000


def test_load_evaluates_deduplicated_rows_once(spark, tmp_path, scratch):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    latest_df = make_df(
        spark,
        "station_name string, d_kst date",
        [("a", "2025-02-03"), ("b", "2025-02-03")],
    )
    instrumented_df = latest_df.mapInArrow(count_rows, latest_df.schema)
    days_df = load.register_day_row_stations(
        Store(spark, str(tmp_path)), instrumented_df, scratch, load.LoadOptions()
    )
    assert collect_sorted_rows(days_df, "station_name", "station_id", "day_no") == [
        ("a", 1, 1),
        ("b", 2, 2),
    ]
    assert rows_evaluated.value == 2


def test_batch_does_not_merge_earlier_changes_for_unaffected_hours(spark, tmp_path):
    target_store = Store(spark, str(tmp_path))
    target_store.readings.amend(make_df(spark, schemas.READINGS, make_readings(200)))
    batch_df = make_df(
        spark,
        schemas.READINGS,
        [(-1, 0, START, 60), (-2, 199, START + timedelta(hours=133.5), 85)],
    )
    target_store.readings.amend(batch_df)
    with record_execution(spark) as metrics:
        hourly_df = upserts.aggregate_affected_hours(
            target_store, batch_df, footprints.compute_footprint(batch_df)
        )
        assert collect_sorted_rows(hourly_df, "station_id", "n_samples", "laeq") == [
            (0, 1, 60),
            (199, 2, 82.4),
        ]
    assert metrics.rows_shuffled < 50
