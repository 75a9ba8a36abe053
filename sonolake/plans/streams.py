"""Queries that replay the recorded feed through a streaming job and return the job's output table.

The feed is replayed in several batches, and the job stops and resumes from its checkpoint between them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sonolake.operators.merges import flag_matching_rows
from sonolake.scratch import ScratchDir
from sonolake.sources.folder import TableFolder
from sonolake.sources.table import Table
from sonolake.streaming import feed, levels, sessions
from sonolake.streaming.batches import replay


def _replay_feed(
    tables: TableFolder, job: Callable[[DataFrame, str, str], StreamingQuery]
) -> str:
    """Run ``job(messages, location, checkpoint)`` over the full feed, and return the new output location."""
    scratch = ScratchDir(tables.spark)
    location = scratch.new_path("live")
    checkpoint = scratch.new_path("checkpoint")
    replay(
        tables.feed,
        "received_at",
        lambda messages: job(messages, location, checkpoint),
        scratch,
    )
    return location


def stream_validate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated messages from the accepted and quarantine tables, with their validation results."""
    tables = TableFolder(spark, folder)
    location = _replay_feed(
        tables,
        lambda messages, *paths: feed.validate_feed(messages, tables.stations, *paths),
    )
    accepted = feed.read_validated_messages(spark, location, feed.ACCEPTED)
    quarantined = feed.read_validated_messages(spark, location, feed.QUARANTINE)
    return accepted.unionByName(quarantined).select(
        "message_id", *feed.MEASUREMENT_COLUMNS, "verdict"
    )


def stream_upsert_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a working copy, and return all readings; ``from_feed`` flags the upserted rows."""
    tables = TableFolder(spark, folder)
    store = tables.working_copy(ScratchDir(spark))
    _replay_feed(
        tables,
        lambda messages, _location, checkpoint: feed.upsert_feed(
            store, messages, checkpoint
        ),
    )
    incoming = feed.filter_complete_messages(tables.feed).join(
        tables.stations, "station_id", "semi"
    )
    return flag_matching_rows(
        store.readings.rows(), incoming.select(*feed.READING_KEY), "from_feed"
    )


def stream_hourly_laeq(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly levels incrementally from the feed, including late readings and corrections."""
    location = _replay_feed(TableFolder(spark, folder), levels.track_hourly_levels)
    return Table(spark, location, levels.HOURS).rows()


def stream_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's daily and all-time loudest hours incrementally from the feed."""
    return levels.read_live_peaks(
        spark, _replay_feed(TableFolder(spark, folder), levels.track_peaks)
    )


def stream_sliding_leq(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's Leq over one-hour windows that slide every 15 minutes."""
    location = _replay_feed(TableFolder(spark, folder), levels.track_sliding_leq)
    return Table(spark, location, levels.WINDOWS).rows()


def stream_loud_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize messages at or above 70 dB, with a maximum gap of ten minutes."""
    location = _replay_feed(TableFolder(spark, folder), sessions.track_loud_sessions)
    return Table(spark, location, sessions.SESSIONS).rows().drop("batch_id")


def stream_station_status(
    spark: SparkSession,
    folder: str,
    as_of: datetime = datetime(2024, 3, 2, 15, tzinfo=UTC),
) -> DataFrame:
    """Return each registered station's latest reading and whether it had stopped reporting by ``as_of``."""
    tables = TableFolder(spark, folder)
    latest_readings = Table(
        spark, _replay_feed(tables, feed.track_latest_readings), feed.LATEST_READINGS
    )
    return feed.get_station_status(tables.stations, latest_readings.rows(), as_of)
