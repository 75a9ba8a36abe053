"""Conversions between instants, local wall-clock times and the publisher's hour labels.

Hour labels run from 1 to 24, where label 1 is the hour starting at 00:00. The expressions use whole hours
since the Unix epoch, which is fast and independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from sonolake.functions.columns import ColumnOrName, as_column

LOCAL_ZONE = "Asia/Seoul"

# First and last daytime clock hours, inclusive; these correspond to labels 7 and 21.
DAY_HOURS = (6, 20)
HOUR_LABELS = range(1, 25)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _local_periods(instant: ColumnOrName, zone: str, period_seconds: int) -> Column:
    local_ts = instant if zone == "UTC" else F.from_utc_timestamp(instant, zone)
    return F.floor(F.unix_seconds(local_ts) / period_seconds).cast("int")


def _label_to_epoch_hours(date: ColumnOrName, label: ColumnOrName) -> Column:
    return F.unix_date(date) * 24 + as_column(label) - 1


def _epoch_hours_to_wall_clock(epoch_hours: Column) -> Column:
    return F.expr(_EPOCH) + epoch_hours.cast("interval hour")


def local_hour_start(instant: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert an instant to local wall-clock time, truncated to the hour."""
    return _epoch_hours_to_wall_clock(_local_periods(instant, zone, 3600))


def local_clock_hour(instant: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return an instant's local hour of day, from 0 to 23."""
    return F.pmod(_local_periods(instant, zone, 3600), F.lit(24))


def local_date(instant: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    return F.date_from_unix_date(_local_periods(instant, zone, 86400))


def local_month(instant: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the first day of an instant's local month."""
    return month_start(local_date(instant, zone))


def local_week(instant: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Return the Monday of an instant's local week."""
    return week_start(local_date(instant, zone))


def source_month(instant: ColumnOrName) -> Column:
    """Return the first day of an instant's UTC month, which is the partition key for readings."""
    return local_month(instant, "UTC")


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date or wall-clock time to the first day of its month."""
    return F.trunc(date, "month")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date or wall-clock time."""
    return F.trunc(date, "week")


def is_weekend(date: ColumnOrName) -> Column:
    return F.weekday(date) >= 5


def label_to_wall_clock(date: ColumnOrName, label: ColumnOrName) -> Column:
    """Convert a date and hour label to the local wall-clock time at the start of that hour."""
    return _epoch_hours_to_wall_clock(_label_to_epoch_hours(date, label))


def local_to_utc(
    date: ColumnOrName, label: ColumnOrName, zone: str = LOCAL_ZONE
) -> Column:
    """Convert a local date and hour label to the UTC timestamp at the start of that hour."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(_label_to_epoch_hours(date, label).cast("bigint") * 3600),
        zone,
    )


def is_day(clock_hour: ColumnOrName) -> Column:
    return as_column(clock_hour).between(*DAY_HOURS)


def part_of_day(clock_hour: ColumnOrName) -> Column:
    """Return ``day`` from 06:00 to 20:59, otherwise ``night``."""
    return F.when(is_day(clock_hour), "day").otherwise("night")


def wall_clock_micros(wall_clock: ColumnOrName) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01 00:00:00."""
    return F.call_function(
        "div", as_column(wall_clock) - F.expr(_EPOCH), F.expr("INTERVAL 1 MICROSECOND")
    )


def utc_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to UTC wall-clock time (``timestamp_ntz``)."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(instant)


def in_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def instant_literal(dt: datetime) -> Column:
    return F.lit(in_utc(dt).isoformat()).cast("timestamp")


def wall_clock_literal(dt: datetime) -> Column:
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
