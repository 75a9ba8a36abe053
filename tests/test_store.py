"""Tests for the upsert and station registry jobs against a pre-populated store."""

from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sonolake import schemas
from sonolake.jobs import stations, upserts
from sonolake.jobs.sql import run_sql
from sonolake.scratch import ScratchDir
from sonolake.sources.store import Store
from tests.builders import make_df, collect_sorted_rows

EARLIER = "2025-03-01 00:00"
NOW = "2025-03-02 00:00"
AS_OF = datetime.fromisoformat(NOW)

STATIONS = [
    (1, "both", (127.0, 37.5)),
    (2, "readings only", None),
    (3, "levels only", (127.1, 37.6)),
]
READINGS = [
    (10, 1, "2025-01-31 15:00", 60, None),
    (11, 1, "2025-01-31 15:30", 70, "night"),
    (12, 2, "2025-02-10 03:00", 65, "day"),
]
HOURLY = [
    (1, "2025-02-01 00:00", 1, 60, EARLIER, EARLIER),
    (3, "2024-12-01 00:00", None, 50, None, None),
]
DAILY = [
    (1, "2025-02-01", 72.5, 69.4, None, EARLIER),
    (3, "2025-02-01", 50, 40, EARLIER, EARLIER),
]


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path / "it's a store"))
    for table, rows in zip(
        seeded_store.tables, (STATIONS, READINGS, HOURLY, DAILY), strict=True
    ):
        table.append(make_df(spark, table.spec.schema, rows))
    return seeded_store


def list_partition_files(table, partition):
    return sorted(Path(table.path.removeprefix("file:"), partition).glob("*.parquet"))


def test_create_registers_existing_files_and_catalog_reflects_later_writes(
    spark, store
):
    store.create("adopted").create("adopted")
    assert (
        collect_sorted_rows(spark.table("adopted.noise_reading").drop("src_month"))
        == READINGS
    )
    store.readings.upsert(
        make_df(
            spark,
            schemas.READINGS,
            [(13, 2, "2025-02-10 03:00", 1), (14, 2, "2025-05-01", 2)],
        )
    )
    assert collect_sorted_rows(spark.table("adopted.noise_reading"), "db_level") == [
        (1,),
        (2,),
        (60,),
        (70,),
    ]


@pytest.mark.parametrize("max_keys", [2**60, 0], ids=["broadcast", "shuffled"])
def test_upsert_rewrites_only_affected_partitions(
    spark, store, scratch, monkeypatch, max_keys
):
    monkeypatch.setattr("sonolake.sources.table.MAX_BROADCAST_KEYS", max_keys)
    february_files = list_partition_files(store.readings, "src_month=2025-02-01")
    staged_rows = [
        ("a", "both", "2025-02-01", 1, 61),
        ("b", "both", "2025-02-01", 1, 63),
        ("b", "both", "2025-02-01", 7, 75),
        ("b", "unknown", "2025-02-01", 1, 50),
        *[("c repeats", "both", "2025-02-01", 1, 99)] * 2,
    ]
    for _ in range(2):
        upserts.upsert_readings(
            store, make_df(spark, schemas.STAGED_READINGS, staged_rows), scratch
        )
        assert collect_sorted_rows(store.readings.rows()) == [
            (10, 1, "2025-01-31 15:00", 63, "night"),
            *READINGS[1:],
            (12 + 7, 1, "2025-01-31 21:00", 75, "day"),
        ]
    assert (
        february_files
        and list_partition_files(store.readings, "src_month=2025-02-01")
        == february_files
    )
    assert collect_sorted_rows(store.latest_log(upserts.REJECTED_PATHS_LOG)) == [
        ("c repeats", 1, "noise_reading")
    ]


@pytest.mark.parametrize("max_keys", [2**60, 0], ids=["broadcast", "shuffled"])
def test_failed_upsert_leaves_no_partial_writes(spark, store, monkeypatch, max_keys):
    monkeypatch.setattr("sonolake.sources.table.MAX_BROADCAST_KEYS", max_keys)
    updated_row = (13, 1, "2025-01-31 15:00", 61, "night")
    new_row = (14, 2, "2025-02-10 04:00", 66, "day")
    batch_df = make_df(spark, schemas.READINGS, [updated_row, new_row]).repartition(2)
    with pytest.raises(PySparkException, match="lost"):
        store.readings.upsert(
            batch_df.withColumn(
                "part_of_day", F.expr("if(reading_id = 13, raise_error('lost'), 'x')")
            )
        )
    assert collect_sorted_rows(store.readings.rows()) == READINGS
    store.readings.upsert(batch_df, retain=["reading_id"])
    assert collect_sorted_rows(store.readings.rows()) == [
        (10, *updated_row[1:]),
        *READINGS[1:],
        new_row,
    ]


def test_changes_are_merged_on_read_until_compacted(spark, store):
    table = store.create("amended").readings
    january_files = list_partition_files(store.readings, "src_month=2025-01-01")
    table.amend(
        make_df(
            spark,
            schemas.READINGS,
            [(13, 1, "2025-01-31 15:00", 61, "x"), (14, 2, "2025-04-01", 1, "x")],
        )
    )
    table.amend(
        make_df(
            spark,
            schemas.READINGS,
            [(15, 1, "2025-01-31 15:00", 62), (16, 2, "2025-04-01", 2)],
        )
    )
    table.retract(table.rows().filter("reading_id = 11").select(*table.spec.key))
    expected = [
        (10, 1, "2025-01-31 15:00", 62, None),
        READINGS[2],
        (14, 2, "2025-04-01 00:00", 2, None),
    ]
    assert collect_sorted_rows(Store(spark, store.location).readings.rows()) == expected
    assert (
        list_partition_files(table, "src_month=2025-01-01") == january_files
        and upserts.get_max_reading_id(store) == 16
    )

    table.upsert(make_df(spark, schemas.READINGS, [(10, 1, "2025-01-31 15:00", 63)]))
    store.compact()
    expected[0] = (10, 1, "2025-01-31 15:00", 63, None)
    assert (
        collect_sorted_rows(table.rows())
        == collect_sorted_rows(spark.table("amended.noise_reading").drop("src_month"))
        == expected
    )
    assert not list(
        Path(store.location.removeprefix("file:"), "changes").rglob("*.parquet")
    )


def test_change_threshold_triggers_partition_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("sonolake.sources.table.CHANGES_BEFORE_FOLDING", 2)
    for level in (61, 62, 63):
        store.readings.amend(
            make_df(spark, schemas.READINGS, [(level, 1, "2025-01-31 15:00", level)])
        )
    assert collect_sorted_rows(store.readings.rows()) == [
        (10, 1, "2025-01-31 15:00", 63, None),
        *READINGS[1:],
    ]
    assert not list(
        Path(store.location.removeprefix("file:"), "changes").rglob("*.parquet")
    )


def test_dst_gap_does_not_create_duplicate_timestamps(spark, store, scratch):
    staged_df = make_df(
        spark,
        schemas.STAGED_READINGS,
        [("a", "both", "2025-03-30", label, label) for label in (2, 3, 4)],
    )
    merged_df = upserts.upsert_readings(store, staged_df, scratch, zone="Europe/Berlin")
    assert collect_sorted_rows(merged_df, "ts_utc", "db_level") == [
        ("2025-03-30 00:00", 2),
        ("2025-03-30 01:00", 4),
    ]


def test_failed_write_leaves_table_unchanged(store):
    original_rows = collect_sorted_rows(store.stations.rows(), "station_id", "name")
    failing_df = store.stations.rows().withColumn(
        "name", F.expr("if(station_id = 3, raise_error('lost'), 'x')")
    )
    with pytest.raises(PySparkException, match="lost"):
        store.stations.upsert(failing_df)
    assert (
        collect_sorted_rows(store.stations.rows(), "station_id", "name")
        == original_rows
    )


def test_compaction_clusters_files_by_station_range(spark, store, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unclustered_rows = [
        (n, n % 50, datetime(2025, 6, 1 + n // 50), 60, None) for n in range(1000)
    ]
    store.readings.append(
        make_df(spark, schemas.READINGS, unclustered_rows).repartition(5)
    )
    original_rows = collect_sorted_rows(store.readings.rows())
    store.readings.compact()
    june_df = store.readings.read().filter("src_month = '2025-06-01'")
    file_stats_df = june_df.groupBy("_metadata.file_path").agg(
        F.min("station_id"), F.max("station_id")
    )
    ranges = collect_sorted_rows(file_stats_df.drop("file_path"))
    assert len(ranges) > 1 and all(
        previous[1] <= current[0] for previous, current in pairwise(ranges)
    )
    assert collect_sorted_rows(store.readings.rows()) == original_rows


def test_refresh_preserves_creation_times_and_hours_without_readings(store):
    upserts.refresh_hourly(store, as_of=AS_OF)
    assert collect_sorted_rows(store.hourly.rows()) == [
        (1, "2025-02-01 00:00", 2, 67.4, EARLIER, NOW),
        (2, "2025-02-10 12:00", 1, 65, NOW, NOW),
        HOURLY[1],
    ]


def test_refresh_with_mid_hour_bound_aggregates_partial_hour(store):
    upserts.refresh_hourly(
        store, datetime(2025, 1, 31, 15, 30), datetime(2025, 2, 10, 3), AS_OF
    )
    assert collect_sorted_rows(store.hourly.rows()) == [
        (1, "2025-02-01 00:00", 1, 70, EARLIER, NOW),
        HOURLY[1],
    ]


def test_affected_hour_is_fully_recomputed_across_month_partitions(spark, store):
    month_boundary_rows = [
        (20, 2, "2025-03-31 23:45", 60),
        (21, 2, "2025-04-01 00:15", 70),
    ]
    store.readings.append(make_df(spark, schemas.READINGS, month_boundary_rows))
    upserts.refresh_affected_hours(
        store, store.readings.rows().filter("reading_id = 21"), AS_OF, "Asia/Kolkata"
    )
    assert collect_sorted_rows(store.hourly.rows()) == [
        HOURLY[0],
        (2, "2025-04-01 05:00", 2, 67.4, NOW, NOW),
        HOURLY[1],
    ]


def test_hourly_upsert_preserves_existing_sample_count(spark, store, scratch):
    staged_df = make_df(
        spark,
        schemas.STAGED_HOUR_LEVELS,
        [("a", "both", "2025-02-01", label, 55) for label in (1, 2, 25)],
    )
    upserts.upsert_hourly_levels(store, staged_df, scratch, AS_OF)
    assert collect_sorted_rows(store.hourly.rows()) == [
        (1, "2025-02-01 00:00", 1, 55, EARLIER, NOW),
        (1, "2025-02-01 01:00", None, 55, NOW, NOW),
        HOURLY[1],
    ]


def test_day_night_upsert_requires_both_levels_and_preserves_null_creation_time(
    spark, store, scratch
):
    staged_rows = [
        ("a", "both", "2025-02-01", 73, 70),
        ("a", "levels only", "2025-02-01", 73, None),
    ]
    upserts.upsert_day_night(
        store, make_df(spark, schemas.STAGED_DAY_NIGHT, staged_rows), scratch, AS_OF
    )
    assert collect_sorted_rows(store.daily.rows()) == [
        (1, "2025-02-01", 73, 70, None, NOW),
        DAILY[1],
    ]


def test_register_stations_is_idempotent(spark, store, scratch):
    names_df = make_df(spark, "name string", [("신촌",), ("both",), ("신사",)])
    assert collect_sorted_rows(
        stations.register_stations(store, names_df, scratch), "station_id", "name"
    ) == [(4, "신사"), (5, "신촌")]
    assert stations.register_stations(store, names_df, scratch).isEmpty()
    assert store.stations.rows().count() == 5


def test_register_stations_can_skip_ids_of_orphaned_rows(spark, store, scratch):
    store.daily.append(make_df(spark, schemas.DAILY, [(4, "2025-02-01", 50, 40)]))
    added_df = stations.register_stations(
        store, make_df(spark, "name string", [("new",)]), scratch, skip_orphans=True
    )
    assert collect_sorted_rows(added_df, "station_id") == [(5,)]


def test_finds_max_id_across_many_partitions(spark, store):
    history = [
        (100 if month == 3 else 20 + month, 1, datetime(2020, month, 1), 60)
        for month in range(1, 13)
    ]
    store.readings.upsert(make_df(spark, schemas.READINGS, [*history, *READINGS]))
    assert store.readings.rows().count() == 15
    assert collect_sorted_rows(store.readings.greatest("reading_id")) == [(100,)]


def test_update_coordinates_by_name(spark, store, scratch):
    coordinates = [
        (1, "readings only", 1.0, 2.0),
        (2, "readings only", 1.0, 200.0),
        (3, "unknown", 5.0, 5.0),
    ]
    coordinates_df = make_df(
        spark, "survey_id bigint, name string, lon double, lat double", coordinates
    )
    stations.update_coordinates(store, coordinates_df, scratch, on="name")
    assert collect_sorted_rows(store.stations.rows(), "station_id", "geom.*") == [
        (1, 127, 37.5),
        (2, 1, 2),
        (3, 127.1, 37.6),
    ]


def test_retire_stations_deletes_levels_even_if_partition_becomes_empty(
    spark, store, scratch
):
    requests_df = make_df(
        spark, schemas.REQUESTS, [(1, "retire", 1), (2, "retire", 3), (3, "retire", 9)]
    )
    outcomes_df = stations.retire_stations(store, requests_df, scratch)
    assert collect_sorted_rows(outcomes_df) == [
        (1, "refused", 2, 0, 0),
        (3, "retired", 0, 1, 1),
        (9, "unknown", 0, 0, 0),
    ]
    reopened_store = Store(spark, store.location)
    assert collect_sorted_rows(reopened_store.stations.rows(), "station_id") == [
        (1,),
        (2,),
    ]
    assert [
        collect_sorted_rows(table.rows()) for table in reopened_store.tables[1:]
    ] == [READINGS, HOURLY[:1], DAILY[:1]]


def test_rekey_stations_cascades_to_readings(spark, store, scratch):
    requests_df = make_df(
        spark, schemas.REQUESTS, [(1, "rekey", 1, 7), (2, "rekey", 2, 8)]
    )
    assert collect_sorted_rows(
        stations.rekey_stations(store, requests_df, scratch)
    ) == [(1, 7, "blocked", 0), (2, 8, "moved", 1)]
    names = dict(collect_sorted_rows(store.stations.rows(), "station_id", "name"))
    assert names == {1: "both", 3: "levels only", 8: "readings only"}
    assert collect_sorted_rows(store.readings.rows()) == [
        *READINGS[:2],
        (12, 8, "2025-02-10 03:00", 65, "day"),
    ]


def test_sql_parameters_are_bound_as_literals(store):
    statement = "SELECT station_id FROM stations WHERE name = :name"
    assert collect_sorted_rows(
        run_sql(store.snapshot(), statement, {"name": "both"})
    ) == [(1,)]
    assert run_sql(store.snapshot(), statement, {"name": "x' OR 'a' = 'a"}).isEmpty()
    assert (
        run_sql(
            store.snapshot(),
            "CREATE OR REPLACE TEMP VIEW loud AS SELECT * FROM noise_level_h",
        ).collect()
        == []
    )


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    with ScratchDir(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with ScratchDir(spark) as inner:
            [inner_file, *_] = inner.keep(spark.range(3)).inputFiles()
        assert not Path(inner_file.removeprefix("file://")).exists()
        assert outer_df.count() == 3
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert checkpoint_dir.removeprefix("file:") in outer_df.inputFiles()[0]
