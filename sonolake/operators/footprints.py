"""The partitions and key ranges that a batch affects, computed once and reused by every downstream write."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.functions.clock import LOCAL_ZONE
from sonolake.operators.merges import MAX_BROADCAST_KEYS


class BatchFootprint(NamedTuple):
    """A batch's row counts per month partition of the readings, the hourly levels and the daily levels.

    ``nearby`` is a predicate that is true for every reading in the same station-hour as a batch reading, and
    ``months_nearby`` are the months of those readings. ``n_dates`` is the approximate number of distinct
    (station, local date) pairs with a reading.
    """

    reading_months: Counter[str]
    hour_months: Counter[str]
    day_months: Counter[str]
    months_nearby: set[str]
    nearby: Column
    n_dates: int

    @property
    def is_small(self) -> bool:
        """Whether the batch has few enough (station, date) keys to broadcast them."""
        return self.n_dates <= MAX_BROADCAST_KEYS


def compute_footprint(
    readings: DataFrame, zone: str = LOCAL_ZONE, daily: DataFrame | None = None
) -> BatchFootprint:
    """Compute the footprint of readings and any daily levels in one pass, collecting at most three rows per month."""
    batch = readings.select(
        clock.local_month("ts_utc", zone).alias("month"), "ts_utc", "station_id"
    )
    if daily is not None:
        batch = batch.unionByName(
            daily.select(clock.month_start("d_kst").alias("month")),
            allowMissingColumns=True,
        )
    time_bounds = F.expr("min(ts_utc) - INTERVAL 1 HOUR"), F.expr(
        "max(ts_utc) + INTERVAL 1 HOUR"
    )
    month_stats = batch.groupBy(clock.source_month("ts_utc"), "month").agg(
        F.count("*"),
        F.array(*map(clock.source_month, time_bounds)),
        F.array(*map(F.unix_micros, time_bounds)),
        F.array(F.min("station_id"), F.max("station_id")),
        F.approx_count_distinct(
            F.xxhash64("station_id", clock.local_date("ts_utc", zone))
        ),
    )
    reading_months = Counter()
    hour_months = Counter()
    day_months = Counter()
    scan_months, micros, station_ids, n_dates = set(), [], [], 0
    for (
        utc_month,
        local_month,
        row_count,
        months,
        micros_range,
        id_range,
        date_count,
    ) in month_stats.collect():
        if utc_month is None:
            day_months[str(local_month)] = row_count
            continue
        reading_months[str(utc_month)] += row_count
        hour_months[str(local_month)] += row_count
        scan_months.update(map(str, months))
        micros, station_ids, n_dates = (
            micros + micros_range,
            station_ids + id_range,
            n_dates + date_count,
        )
    scan_filter = F.col("ts_utc").between(
        *(F.timestamp_micros(F.lit(fn(micros, default=0))) for fn in (min, max))
    )
    scan_filter &= F.col("station_id").between(
        min(station_ids, default=0), max(station_ids, default=0)
    )
    return BatchFootprint(
        reading_months, hour_months, day_months, scan_months, scan_filter, n_dates
    )
