"""Batch and streaming ingestion from on-disk drop folders: no file is missed, loaded twice or blocked by another."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from sonolake import schemas
from sonolake.jobs import load
from sonolake.jobs.load import LoadOptions
from sonolake.operators.sheets import SheetProfile
from sonolake.sources.drop_folder import read_folder_files
from sonolake.sources.store import Store
from sonolake.streaming.workbooks import watch_folder
from sonolake.task_folder import get_filesystem_settings
from tests.builders import (
    make_df,
    collect_sorted_rows,
    make_raw_workbook,
    make_workbook,
)

MAX_BYTES = 100_000


def make_station_workbook(name, *levels):
    return make_workbook(
        {name: [["측정일", 1, 2, "낮", "밤"], ["2025-02-01", *levels]]}
    )


# The corrupt and oversized files are synthetic. Each entry has content, status, and input and retained row counts.
FILES = {
    "north.xlsx": (make_station_workbook("north", 60, 61, 62, 52), "ok", 2, 1, 1, 1),
    "south.xlsx": (make_station_workbook("south", 63, 64), "ok", 2, 0, 2, 0),
    "east[1].xlsx": (make_station_workbook("east", 65), "ok", 1, 0, 1, 0),
    "_fix.xlsx": (make_station_workbook("west", 66), "ok", 1, 0, 1, 0),
    ".dot.xlsx": (make_station_workbook("centre", 67), "ok", 1, 0, 1, 0),
    "zero.xlsx": (b"", "unreadable", 0, 0, 0, 0),
    "huge row.xlsx": (
        make_raw_workbook({"s": '<row r="3000000000"><c><v>1</v></c></row>'}),
        "unreadable",
        0,
        0,
        0,
        0,
    ),
    "oversized.xlsx": (bytes(MAX_BYTES + 1), "unreadable", 0, 0, 0, 0),
    "no cells.xlsx": (make_workbook({"blank": []}), "empty", 0, 0, 0, 0),
    "old/backup.zip": (b"", "ignored", 0, 0, 0, 0),
    "old/older/west.xlsx": (make_station_workbook("west", 99), "ignored", 0, 0, 0, 0),
    "north_2.xlsx": (make_station_workbook("north", None, 71), "ok", 1, 0, 1, 0),
}


def test_load_and_watch_ingest_valid_files_once_and_log_skipped_files(spark, tmp_path):
    folder = tmp_path / "drop [2025]"
    options = LoadOptions(ledger=True, as_of=datetime(2025, 3, 1))
    (folder / "old" / "older").mkdir(parents=True)
    for name, (content, *_) in FILES.items():
        (folder / name).write_bytes(content)
    with open(folder / "old" / "backup.zip", "wb") as sparse_file:
        sparse_file.truncate(3 << 30)

    batch_store, stream_store = (
        Store(spark, str(tmp_path / name)) for name in ("loaded", "watched")
    )
    load.load_workbooks(
        batch_store, read_folder_files(spark, str(folder), MAX_BYTES), options
    )
    for _ in range(2):
        watch_folder(
            stream_store,
            str(folder),
            str(tmp_path / "checkpoint"),
            None,
            options,
            max_bytes=MAX_BYTES,
        )
    for store in (batch_store, stream_store):
        assert collect_sorted_rows(store.latest_log(load.LEDGER_LOG)) == sorted(
            (name, *FILES[name][1:]) for name in FILES
        )
        assert store.read_log(load.FILES_LOG).count() == len(FILES)
        assert collect_sorted_rows(store.readings.rows(), "db_level") == [
            (60,),
            (63,),
            (64,),
            (65,),
            (66,),
            (67,),
            (71,),
        ]
    assert list(map(collect_sorted_rows, batch_store.snapshot())) == list(
        map(collect_sorted_rows, stream_store.snapshot())
    )


def test_watch_reprocesses_partially_copied_file_once_complete(spark, tmp_path):
    folder = tmp_path / "drop"
    store = Store(spark, str(tmp_path / "store"))
    folder.mkdir()

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 300
        while not (tmp_path / "checkpoint" / "commits" / batch_id).exists():
            assert time.monotonic() < deadline and not watch_future.done()
            time.sleep(0.2)

    (folder / "a.xlsx").write_bytes(make_station_workbook("north", 60)[:100])
    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(
            watch_folder, store, str(folder), str(tmp_path / "checkpoint"), "1 second"
        )
        try:
            wait_for_commit("0")
            (tmp_path / "a.xlsx").write_bytes(make_station_workbook("north", 60))
            (tmp_path / "a.xlsx").replace(folder / "a.xlsx")
            wait_for_commit("1")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(store.read_log(load.FILES_LOG), "status") == [
        ("ok",),
        ("unreadable",),
    ]
    assert collect_sorted_rows(store.hourly.rows(), "laeq") == [(60,)]


def test_load_applies_sheet_profile_and_matches_positions_by_name(spark, tmp_path):
    grid = [
        *[["notes"]] * 35,
        [24, 1, "Tag", "Nacht"],
        ["01.02.2025", 60, 65, 55],
        ["2025-02-02", 61, 66, 56],
    ]
    (tmp_path / "a.xlsx").write_bytes(make_workbook({"Ring": grid, "Markt": grid}))
    profile = SheetProfile(
        ["Tag"],
        ["Datum"],
        ["Tag"],
        ["Nacht"],
        header_rows=40,
        date_formats=["dd.MM.yyyy"],
    )
    positions = [
        (1, "Ring", 16.0, 48.0),
        (2, "Ring", 16.5, 48.5),
        (3, "Ring", 16.0, 99.0),
        (4, "ring", 1.0, 1.0),
    ]
    options = LoadOptions(
        positions=make_df(spark, schemas.POSITIONS, positions), profile=profile
    )
    store = load.load_folder(spark, str(tmp_path), str(tmp_path / "store"), options)
    assert collect_sorted_rows(store.stations.rows(), "name", "geom.*") == [
        ("Markt", 126.978, 37.5665),
        ("Ring", 16.5, 48.5),
    ]
    assert (
        collect_sorted_rows(store.hourly.rows(), "ts_hour_kst", "laeq")
        == [("2025-02-01 00:00", 60)] * 2
    )
    assert (
        collect_sorted_rows(store.daily.rows(), "laeq_day", "laeq_night")
        == [(65, 55)] * 2
    )
    with pytest.raises(ValueError, match="date format"):
        load.load_folder(
            spark,
            str(tmp_path),
            store.location,
            LoadOptions(profile=SheetProfile(date_formats=["M/d"])),
        )


def test_tasks_use_session_mounts_and_credentials(spark, tmp_path):
    # The mount, bucket and credentials are dummy values.
    hadoop_conf = {
        "fs.viewfs.mounttable.example.link./drop": tmp_path.as_uri(),
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.example.access.key": "special",
        "fs.s3a.bucket.example.secret.key": "made up",
    }
    for key, value in hadoop_conf.items():
        spark._jsc.hadoopConfiguration().set(key, value)
    (tmp_path / "a.xlsx").write_bytes(b"bytes")
    assert collect_sorted_rows(
        read_folder_files(spark, "viewfs://example/drop"), "path", "content"
    ) == [("a.xlsx", b"bytes")]
    assert get_filesystem_settings(spark, "s3a", "example") == {
        "access_key": "special",
        "secret_key": "made up",
    }
