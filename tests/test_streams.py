"""Tests that streaming jobs produce the same results regardless of delivery order or batch replays."""

from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sonolake import schemas
from sonolake.plans import streams, streams_sql
from sonolake.sources.folder import TableFolder
from sonolake.sources.table import Table
from sonolake.streaming import feed, levels, sessions
from tests.builders import make_arrow_table, collect_sorted_rows
from tests.compare import assert_same_rows, run_in_duckdb
from tests.streams import StreamHarness


@pytest.fixture
def deliver_badly(spark, awkward_folder, tmp_path):
    """Run a job over the feed in newest-first order, with duplicate messages and a replayed batch."""

    def run(job):
        messages = pq.read_table(f"{awkward_folder}/reading_feed.parquet").sort_by(
            [("received_at", "descending")]
        )
        harness = StreamHarness(spark, tmp_path, job)
        harness.deliver(messages.slice(0, 450))
        harness.deliver(messages.slice(350))
        harness.repeat_last_batch()
        return harness.location

    return run


def test_hourly_levels_and_peaks_match_duckdb(spark, awkward_folder, deliver_badly):
    location = deliver_badly(levels.track_peaks)
    hourly_df = Table(spark, location, levels.HOURS).rows()
    assert_same_rows(
        hourly_df, run_in_duckdb(awkward_folder, streams_sql.FEED_HOURLY_LEVELS)
    )
    assert_same_rows(
        levels.read_live_peaks(spark, location),
        run_in_duckdb(awkward_folder, streams_sql.FEED_PEAKS),
    )


def test_sliding_windows_match_duckdb(spark, awkward_folder, deliver_badly):
    windows_df = Table(
        spark, deliver_badly(levels.track_sliding_leq), levels.WINDOWS
    ).rows()
    assert_same_rows(
        windows_df, run_in_duckdb(awkward_folder, streams_sql.FEED_SLIDING_LEVELS)
    )


def test_sessions_match_duckdb(spark, awkward_folder, deliver_badly):
    sessions_df = (
        Table(spark, deliver_badly(sessions.track_loud_sessions), sessions.SESSIONS)
        .rows()
        .drop("batch_id")
    )
    assert_same_rows(
        sessions_df, run_in_duckdb(awkward_folder, streams_sql.FEED_LOUD_SESSIONS)
    )


def test_station_status_matches_duckdb(spark, awkward_folder, deliver_badly):
    latest_df = Table(
        spark, deliver_badly(feed.track_latest_readings), feed.LATEST_READINGS
    ).rows()
    status_df = feed.get_station_status(
        TableFolder(spark, awkward_folder).stations, latest_df, datetime(2024, 3, 2, 15)
    )
    assert_same_rows(
        status_df, run_in_duckdb(awkward_folder, streams_sql.FEED_STATION_STATUS)
    )


def test_validation_matches_duckdb(spark, awkward_folder, deliver_badly):
    stations_df = TableFolder(spark, awkward_folder).stations
    location = deliver_badly(
        lambda messages_df, *paths: feed.validate_feed(messages_df, stations_df, *paths)
    )
    expected = run_in_duckdb(awkward_folder, streams_sql.FEED_VALIDATION_RESULTS)
    is_accepted = pc.field("verdict") == "accepted"
    for output, predicate in (
        (feed.ACCEPTED, is_accepted),
        (feed.QUARANTINE, ~is_accepted),
    ):
        actual_df = feed.read_validated_messages(spark, location, output).select(
            expected.column_names
        )
        assert_same_rows(actual_df, expected.filter(predicate))


def assert_feed_was_merged(readings_df, tables):
    """Assert that the merge preserves existing reading IDs and assigns higher, unique IDs to new readings."""
    assert readings_df.select("reading_id").distinct().count() == readings_df.count()
    max_existing_id = tables.readings.agg(F.max("reading_id")).first()[0]
    masked_df = readings_df.withColumn(
        "reading_id",
        F.when(F.col("reading_id") <= max_existing_id, F.col("reading_id")),
    )
    assert_same_rows(
        masked_df,
        run_in_duckdb(tables.folder, streams_sql.READINGS_AFTER_FEED).select(
            readings_df.columns
        ),
    )


def test_upserts_match_duckdb(spark, awkward_folder, deliver_badly, scratch):
    tables = TableFolder(spark, awkward_folder)
    store = tables.working_copy(scratch)
    deliver_badly(
        lambda messages_df, _location, checkpoint: feed.upsert_feed(
            store, messages_df, checkpoint
        )
    )
    assert_feed_was_merged(store.readings.rows(), tables)


def test_replayed_sample_upserts_match_duckdb(spark, sample_folder):
    assert_feed_was_merged(
        streams.stream_upsert_readings(spark, sample_folder),
        TableFolder(spark, sample_folder),
    )


def make_messages(*rows):
    """Build messages for one station from (ID, event time, level) tuples, all with the same arrival time."""
    return make_arrow_table(
        schemas.FEED,
        [
            (message_id, 1, event_time, level, None, "2024-06-01")
            for message_id, event_time, level in rows
        ],
    )


def test_correction_fully_retracts_previous_peak(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, levels.track_peaks)
    harness.deliver(
        make_messages(
            (1, "2024-01-05 00:00", 999.9),
            (2, "2024-01-05 00:30", 60),
            (3, "2024-03-01 03:00", 68),
        )
    )
    harness.deliver(make_messages((4, "2024-01-05 00:00", 70)))
    assert collect_sorted_rows(levels.read_live_peaks(spark, harness.location)) == [
        (1, "day_peak", "2024-01-05", 9, 67.4),
        (1, "day_peak", "2024-03-01", 12, 68),
        (1, "global_peak", "2024-03-01", 12, 68),
    ]


def test_late_message_merges_sessions_across_partitions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, sessions.track_loud_sessions)
    table = Table(spark, harness.location, sessions.SESSIONS)
    harness.deliver(
        make_messages((1, "2024-03-03 14:50", 70), (2, "2024-03-03 15:10", 72))
    )
    assert len(table.partitions_of(table.rows())) == 2
    harness.deliver(
        make_messages((3, "2024-03-03 15:00", 71), (1, "2024-03-03 14:50", 70))
    )
    assert collect_sorted_rows(table.rows().drop("batch_id")) == [
        (1, "2024-03-03 14:50", "2024-03-03 15:10", 3, 72)
    ]


def test_late_messages_are_processed_without_streaming_state(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, levels.track_sliding_leq)
    query = harness.deliver(
        make_messages((1, "2024-01-01 00:00", 60), (2, "2024-03-01 00:00", 70))
    )
    assert not query.lastProgress["stateOperators"]
    harness.deliver(
        make_messages((1, "2024-01-01 00:00", 60), (3, "2024-01-01 00:00", 99))
    )
    windows_df = Table(spark, harness.location, levels.WINDOWS).rows()
    assert (
        collect_sorted_rows(windows_df, "n_messages", "max_level")
        == [(1, 70)] * 4 + [(2, 99)] * 4
    )


def test_running_query_skips_batch_without_valid_messages(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "live")
    input_dir.mkdir()
    pq.write_table(
        make_messages((1, "2024-01-05 00:00", None)), input_dir / "1.parquet"
    )
    pq.write_table(make_messages((2, "2024-01-05 00:00", 60)), input_dir / "2.parquet")
    stream_df = feed.read_feed(spark, str(input_dir), files_per_batch=1)
    query = levels.track_peaks(
        stream_df, location, str(tmp_path / "checkpoint"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(
        levels.read_live_peaks(spark, location), "kind", "laeq"
    ) == [("day_peak", 60), ("global_peak", 60)]
