"""Upserts by key, and the rules that select which staged rows are merged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from sonolake.functions import clock
from sonolake.functions.clock import HOUR_LABELS
from sonolake.operators.joins import repartition_by_range

# Maximum number of keys to broadcast. At this limit, their hashes take tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000


def hint_hash_join(table: DataFrame, n_rows: int) -> DataFrame:
    """Mark a narrow table of at most ``n_rows`` rows as a hash join's build side, to avoid sorting the other side."""
    return (
        F.broadcast(table)
        if n_rows <= MAX_BROADCAST_KEYS
        else table.hint("shuffle_hash")
    )


def upsert_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    retain: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming``, which must have the same columns and one row per key, into ``stored``.

    Matched rows take the incoming values, including nulls, except in the ``retain`` columns.
    """
    value_columns = [name for name in stored.columns if name not in key]
    target = stored.withColumn("is_stored", F.lit(True))
    source = incoming.selectExpr(
        *key,
        *(f"{name} AS new_{name}" for name in value_columns),
        "true AS is_incoming",
    )

    def merge_expr(name: str) -> str:
        if name in key:
            return name
        if name in retain:
            return f"if(is_stored, {name}, new_{name}) AS {name}"
        return f"if(is_incoming, new_{name}, {name}) AS {name}"

    return target.join(source, list(key), "full").selectExpr(
        *map(merge_expr, stored.columns)
    )


def upsert_range_partitioned(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    retain: Sequence[str] = (),
    n_rows: int = 0,
) -> DataFrame:
    """Like ``upsert_rows``, but return evenly sized range partitions sorted by key. Keys must not be null.

    A single shuffle and sort both matches and orders the rows; a join would need a second of each.
    Pass the combined row count as ``n_rows``, if known, to limit the partition size.
    """
    is_incoming = F.col("is_incoming")
    combined = stored.withColumn("is_incoming", F.lit(False)).unionByName(
        incoming.withColumn("is_incoming", F.lit(True))
    )
    key_window = Window.partitionBy(*key).orderBy(is_incoming.desc())
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def merge_expr(name: str) -> Column:
        return F.when(
            F.first(is_incoming).over(running_window),
            F.first(name).over(running_window),
        ).otherwise(F.col(name))

    columns = (
        name if name in (*key, *retain) else merge_expr(name).alias(name)
        for name in stored.columns
    )
    is_matched_incoming = is_incoming & F.lead(is_incoming).over(key_window).isNotNull()
    merged = repartition_by_range(combined, *key, n_rows=n_rows).select(
        *columns, is_matched_incoming.alias("is_absorbed")
    )
    return merged.filter("NOT is_absorbed").drop("is_absorbed")


def split_by_keys(stored: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into rows whose key hash matches one of ``keys`` and the rest, without a shuffle.

    The caller must check that ``keys`` is small enough to broadcast.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(stored.schema[name].dataType) for name in keys.columns)
    )
    return _split_by_hashes(stored, keys.select(key_hash), key_hash)


def _split_by_hashes(
    stored: DataFrame, hashes: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    broadcast_hashes = F.broadcast(hashes.toDF("key_hash"))
    hash_matches = key_hash == F.col("key_hash")
    return stored.join(broadcast_hashes, hash_matches, "semi"), stored.join(
        broadcast_hashes, hash_matches, "anti"
    )


def split_by_periods(stored: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like ``split_by_keys``, for any number of keys that start with a station and end with a time.

    Broadcasts hashes of station and day, week or month, using the finest granularity that fits the broadcast
    limit. If none fits, all rows are treated as possible matches.
    """
    key_types = [stored.schema[name].dataType for name in keys.columns]
    if isinstance(key_types[-1], DateType | TimestampType | TimestampNTZType):
        station, time = (
            F.col(keys.columns[index]).cast(key_types[index]) for index in (0, -1)
        )
        hashes = [
            F.xxhash64(station, truncate(time))
            for truncate in (F.to_date, clock.week_start, clock.month_start)
        ]
        for key_hash, count in zip(
            hashes, keys.agg(*map(F.approx_count_distinct, hashes)).first(), strict=True
        ):
            if count <= MAX_BROADCAST_KEYS:
                return _split_by_hashes(
                    stored, keys.select(key_hash.alias("period")).distinct(), key_hash
                )
    return stored, stored.limit(0)


def flag_matching_rows(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Flag rows whose station and time are in ``keys`` in column ``name``. Only possible matches are shuffled."""
    candidates, unmatched = split_by_periods(rows, keys)
    flagged = candidates.join(
        keys.distinct().withColumn(name, F.lit(True)), keys.columns, "left"
    )
    return flagged.fillna({name: False}).unionByName(
        unmatched.withColumn(name, F.lit(False))
    )


def apply_changes(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    retain: Sequence[str] = (),
    are_few: bool = True,
) -> DataFrame:
    """Apply the latest change per key to ``stored``. ``changes`` must also have ``change_no`` and ``is_removed``.

    The ``retain`` columns come from the stored row or, for a new key, from its first change. If ``are_few``
    is set, stored rows with no changes bypass the merge to avoid a shuffle.
    """
    value_columns = [
        name for name in (*stored.columns, "is_removed") if name not in key
    ]
    latest = changes.groupBy(*key).agg(
        *(
            (F.min_by if name in retain else F.max_by)(name, "change_no").alias(name)
            for name in value_columns
        )
    )
    if are_few or not retain:
        candidates, unchanged = (
            stored.join(changes.select(*key), list(key), how)
            for how in ("semi", "anti")
        )
    else:
        candidates, unchanged = stored, stored.limit(0)
    merged = (
        upsert_rows(
            candidates.withColumn("is_removed", F.lit(False)), latest, key, retain
        )
        if retain
        else latest
    )
    return (
        merged.filter("NOT is_removed").select(*stored.columns).unionByName(unchanged)
    )


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key.

    Uses an aggregate rather than a window, so rows are partially deduplicated before the shuffle and
    streaming DataFrames are supported.
    """
    value_columns = [
        name for name in rows.columns if name not in (*key, *version_columns)
    ]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*version_columns, *value_columns)).alias("latest")
    )
    return latest.select(*key, "latest.*")


def filter_complete_rows(staged: DataFrame) -> DataFrame:
    """Keep staged rows with no missing values and, if the column exists, a valid ``hour_label``."""
    non_null = staged.dropna()
    if "hour_label" in staged.columns:
        return non_null.filter(
            F.col("hour_label").between(HOUR_LABELS[0], HOUR_LABELS[-1])
        )
    return non_null


def find_paths_with_duplicates(daily_counts: DataFrame) -> DataFrame:
    """Find files with duplicate keys, given ``n_repeated`` per file, station and date."""
    return (
        daily_counts.filter("n_repeated > 0")
        .groupBy("path")
        .agg(F.sum("n_repeated").alias("n_repeated_keys"))
    )


def audit_timestamp(as_of: datetime | None) -> Column:
    """Return ``as_of`` (default: now) as a UTC wall-clock literal."""
    return clock.wall_clock_literal(clock.in_utc(as_of or datetime.now(UTC)))


def with_audit_timestamps(rows: DataFrame, as_of: datetime | None) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to ``as_of`` (default: now)."""
    timestamp = audit_timestamp(as_of)
    return rows.withColumns({"created_at": timestamp, "updated_at": timestamp})
