"""Upsert readings and levels into the store. All jobs in this module are safe to rerun."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.functions.clock import HOUR_LABELS, LOCAL_ZONE
from sonolake.operators import day_rows, levels, merges
from sonolake.operators.footprints import BatchFootprint, compute_footprint
from sonolake.operators.joins import resolve_station_ids
from sonolake.operators.numbering import number_rows
from sonolake.scratch import ScratchDir
from sonolake.sources.store import Store
from sonolake.sources.table import Table

REJECTED_PATHS_LOG = "refused_paths"

_DATE_KEYS = ["station_id", "d_kst"]
_STAGED_DATE_KEYS = ["path", "station_name", "d_kst"]


def get_max_reading_id(store: Store) -> int:
    """Return the maximum stored reading id, or 0 if there is none. New ids start after it."""
    return max(
        (
            row.reading_id or 0
            for row in store.readings.greatest("reading_id").collect()
        ),
        default=0,
    )


def upsert_reading_changes(
    store: Store, incoming: DataFrame, scratch: ScratchDir
) -> None:
    """Upsert one reading per station and timestamp as a change record, without rewriting existing data.

    Ids are assigned in station and time order, starting after the maximum stored id. A reading that replaces
    an existing one inherits its id instead, which leaves a gap in the sequence.
    """
    store.readings.amend(
        number_rows(
            incoming,
            store.readings.spec.key,
            "reading_id",
            scratch,
            get_max_reading_id(store),
        )
    )


def _with_hour(readings: DataFrame, zone: str) -> DataFrame:
    return readings.withColumn("ts_hour_kst", clock.local_hour_start("ts_utc", zone))


def refresh_hourly(
    store: Store,
    from_utc: datetime | None = None,
    to_utc: datetime | None = None,
    as_of: datetime | None = None,
    zone: str = LOCAL_ZONE,
) -> None:
    """Recompute the hourly levels from the readings in ``[from_utc, to_utc)``, or from all readings by default.

    If a bound falls mid-hour, that hour is computed from partial data. Hours without readings are left unchanged.
    """
    readings = levels.filter_readings_by_time(
        store.readings.read(), from_utc, to_utc
    ).filter("ts_utc IS NOT NULL")
    with ScratchDir(store.spark) as scratch:
        hours_by_date = scratch.keep(levels.aggregate_hours_by_date(readings, zone))
        months = store.hourly.partitions_of(
            hours_by_date.select(F.col("d_kst").alias("ts_hour_kst"))
        )
        existing_hours = store.hourly.rows(months)
        n_hours = sum(months.values()) * len(HOUR_LABELS) + existing_hours.count()
        store.hourly.rewrite_sorted(
            levels.refreshed_hours(
                existing_hours, hours_by_date, merges.audit_timestamp(as_of), n_hours
            ),
            months,
        )


def aggregate_affected_hours(
    store: Store,
    changed_readings: DataFrame,
    footprint: BatchFootprint,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Aggregate the hours affected by ``changed_readings``, reading only the relevant months, times and stations."""

    def prune_readings(readings: DataFrame) -> DataFrame:
        candidates = readings.filter(footprint.nearby)
        if not footprint.is_small:
            hour_keys = _with_hour(changed_readings, zone).select(
                *store.hourly.spec.key
            )
            candidates, _ = merges.split_by_periods(
                _with_hour(candidates, zone), hour_keys
            )
        return levels.filter_affected_readings(
            candidates.select(*readings.columns),
            changed_readings,
            zone,
            footprint.is_small,
        )

    return levels.hourly_laeq(
        store.readings.read(footprint.months_nearby, prune_readings), zone
    )


def refresh_affected_hours(
    store: Store,
    changed_readings: DataFrame,
    as_of: datetime | None = None,
    zone: str = LOCAL_ZONE,
    footprint: BatchFootprint | None = None,
) -> DataFrame:
    """Fully recompute only the hours affected by ``changed_readings`` and return their keys, not deduplicated."""
    footprint = footprint or compute_footprint(changed_readings, zone)
    hourly_levels = aggregate_affected_hours(store, changed_readings, footprint, zone)
    with ScratchDir(store.spark) as scratch:
        # Materialise only for a merge, which reads the batch several times; an initial write reads it once.
        hourly_levels = (
            hourly_levels if store.hourly.is_empty() else scratch.keep(hourly_levels)
        )
        store.hourly.upsert(
            merges.with_audit_timestamps(hourly_levels, as_of),
            ["created_at"],
            footprint.hour_months,
        )
    return _with_hour(changed_readings, zone).select(*store.hourly.spec.key)


def _validate_staged_dates(
    store: Store, table: Table, by_date: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the per-date rows of registered stations, with station names resolved to ids.

    A file with duplicate keys among these rows is rejected entirely and logged.
    """
    by_date = scratch.keep(
        resolve_station_ids(by_date, store.stations.rows()).drop("station_name")
    )
    rejected_paths = merges.find_paths_with_duplicates(by_date).withColumn(
        "table_name", F.lit(table.spec.name)
    )
    return by_date.join(
        store.log(REJECTED_PATHS_LOG, rejected_paths), "path", "anti"
    ).drop("n_repeated")


def _get_latest_day_rows(
    store: Store, table: Table, staged: DataFrame, level_col: str, scratch: ScratchDir
) -> DataFrame:
    by_date = day_rows.pivot_hours(
        merges.filter_complete_rows(staged), _STAGED_DATE_KEYS, level_col
    )
    return day_rows.merge_latest_day_rows(
        _validate_staged_dates(store, table, by_date, scratch), _DATE_KEYS, ["path"]
    )


def upsert_readings(
    store: Store, staged: DataFrame, scratch: ScratchDir, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Upsert staged readings keyed by station name, date and hour label, and return them with their provisional ids.

    A file with duplicate keys is rejected entirely. Among the other files, the path that sorts last takes precedence.
    """
    latest_rows = _get_latest_day_rows(
        store, store.readings, staged, "db_level", scratch
    )
    readings = day_rows.to_readings(
        number_rows(latest_rows, _DATE_KEYS, "day_no", scratch),
        get_max_reading_id(store),
        zone,
    )
    store.readings.upsert(readings, retain=["reading_id"])
    return readings


def upsert_hourly_levels(
    store: Store, staged: DataFrame, scratch: ScratchDir, as_of: datetime | None = None
) -> None:
    """Upsert staged precomputed hourly levels using the ``upsert_readings`` rules, preserving stored sample counts."""
    hourly_levels = day_rows.to_hourly_levels(
        scratch.keep(_get_latest_day_rows(store, store.hourly, staged, "laeq", scratch))
    )
    store.hourly.upsert(
        merges.with_audit_timestamps(hourly_levels, as_of),
        retain=["n_samples", "created_at"],
    )


def upsert_day_night(
    store: Store, staged: DataFrame, scratch: ScratchDir, as_of: datetime | None = None
) -> None:
    """Upsert the publisher's staged daily levels using the ``upsert_readings`` rules.

    Rows missing either the day or the night level are ignored.
    """
    level_aggs = (
        F.max(level_col).alias(level_col) for level_col in ("laeq_day", "laeq_night")
    )
    by_date = (
        merges.filter_complete_rows(staged)
        .groupBy(*_STAGED_DATE_KEYS)
        .agg(*level_aggs, F.expr("int(count(*) > 1) AS n_repeated"))
    )
    valid_rows = _validate_staged_dates(store, store.daily, by_date, scratch)
    latest_rows = merges.with_audit_timestamps(
        merges.get_latest_rows(valid_rows, _DATE_KEYS, ["path"]), as_of
    )
    store.daily.upsert(
        latest_rows, ["created_at"], store.daily.partitions_of(valid_rows)
    )
