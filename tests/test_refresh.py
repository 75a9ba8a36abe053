"""Test the hourly refresh's shuffle volume and its handling of edge cases in existing rows."""

from datetime import datetime, timedelta

from sonolake import schemas
from sonolake.jobs import upserts
from sonolake.sources.store import Store
from tests.builders import make_df, collect_sorted_rows
from tests.physical import record_execution

LOCAL_MIDNIGHT = datetime(2025, 1, 31, 15)
EARLIER = "2025-03-01 00:00"
NOW = "2025-03-02 00:00"


def test_refresh_shuffles_at_daily_rather_than_hourly_grain(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    readings = [
        (i, i % 10, LOCAL_MIDNIGHT + timedelta(hours=i // 10), 70) for i in range(2400)
    ]
    store.readings.append(make_df(spark, schemas.READINGS, readings).coalesce(1))
    store.hourly.append(
        make_df(spark, schemas.HOURLY, [(0, "2025-02-01 00:00", 1, 50)])
    )
    with record_execution(spark) as execution:
        upserts.refresh_hourly(store)
    execution.assert_scalable()
    assert execution.rows_shuffled < 250 and execution.rows_written == 2400 + 100
    assert (
        collect_sorted_rows(store.hourly.rows(), "n_samples", "laeq")
        == [(1, 70)] * 2400
    )


def test_refresh_upserts_only_whole_hours_with_readings(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    readings = [
        (hour, 1, LOCAL_MIDNIGHT + timedelta(hours=hour), 60 + hour)
        for hour in (0, 1, 23)
    ]
    store.readings.append(
        make_df(
            spark,
            schemas.READINGS,
            [*readings, (30, None, LOCAL_MIDNIGHT, 55), (31, 1, None, 9)],
        )
    )
    duplicates = [
        (1, "2025-02-01 00:00", 5, 40, created_at, EARLIER)
        for created_at in (None, EARLIER)
    ]
    unaligned_hour, hour_without_readings, other_station, other_month = (
        (station, time, None, 41, EARLIER, None)
        for station, time in zip(
            (1, 1, 2, 1),
            (
                "2025-02-01 01:30",
                "2025-02-01 02:00",
                "2025-02-01 00:00",
                "2025-01-31 23:00",
            ),
            strict=True,
        )
    )
    store.hourly.append(
        make_df(
            spark,
            schemas.HOURLY,
            [*duplicates, unaligned_hour, other_station, other_month],
        )
    )
    store.hourly.amend(make_df(spark, schemas.HOURLY, [hour_without_readings]))
    upserts.refresh_hourly(store, as_of=datetime.fromisoformat(NOW))
    assert collect_sorted_rows(store.hourly.rows()) == [
        (None, "2025-02-01 00:00", 1, 55, NOW, NOW),
        other_month,
        (1, "2025-02-01 00:00", 1, 60, None, NOW),
        (1, "2025-02-01 00:00", 1, 60, EARLIER, NOW),
        (1, "2025-02-01 01:00", 1, 61, NOW, NOW),
        unaligned_hour,
        hour_without_readings,
        (1, "2025-02-01 23:00", 1, 83, NOW, NOW),
        other_station,
    ]
