"""Tests for loading workbooks into a store."""

import os
from datetime import datetime

import pytest

from sonolake.jobs import load
from sonolake.jobs.load import LoadOptions
from sonolake.operators import layers, levels, peaks
from sonolake.sources.drop_folder import read_folder_files
from sonolake.sources.store import Store
from sonolake.streaming.workbooks import watch_folder
from tests.builders import collect_sorted_rows, make_workbook
from tests.streams import delete_last_commit

# The levels in this workbook are synthetic test data.
FEBRUARY_SHEETS = {
    "성수(시간별)": [
        ["측정월 : 2025년 2월"],
        [],
        ["측정일\\시간", 1, 6, 7, 21, 22, 24, 25, "낮", "밤"],
        ["2025-02-01", 60, "61,5", 75, 75, 66, 70, 99, 72.5, 69.4],
        ["2025-02-02", 70, "-", 75, None, 64.126, 62, 99, 72.9, 69.8],
        ["2025-02-03", 65, None, None, None, None, None, None, 71.0],
        ["평균", 65, 61.5, 75, 75, 65, 66, 99, 72.1, 69.6],
    ],
    "시청 (시간별)": [
        ["측정일", 1.0, 10.0, "day", "night"],
        ["2025-02-01", 58, 68, 70.3, 70.2],
    ],
    "안내": [["notes"]],
    "blank": [],
}
FIRST_LOAD = datetime(2025, 3, 1)
SECOND_LOAD = datetime(2025, 3, 2)


def drop(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else make_workbook(content)
        )
    return str(folder)


def load_february(spark, root):
    # The lock file and the corrupt workbooks are synthetic test data.
    files = {
        "2025-02.xlsx": FEBRUARY_SHEETS,
        "~$2025-02.xlsx": b"lock",
        "cut.xlsx": b"PK",
        "empty.xlsx": b"",
    }
    files["notes.xlsx"] = {"안내": [["notes"]]}
    files["twice.xlsx"] = {
        "never loaded": [["측정일", 1], ["2025-02-01", 50], ["2025-02-01", 50]]
    }
    return load.load_folder(
        spark,
        drop(root / "first", files),
        str(root / "store"),
        LoadOptions(as_of=FIRST_LOAD),
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return load_february(spark, tmp_path_factory.mktemp("load"))


def test_stations_are_registered_in_name_order(store):
    assert collect_sorted_rows(
        store.stations.rows(), "station_id", "name", "geom.*"
    ) == [
        (1, "성수", 126.978, 37.5665),
        (2, "시청", 126.978, 37.5665),
    ]


def test_readings_are_stored_in_utc_with_ids_in_timestamp_order(store):
    assert [row[1:] for row in collect_sorted_rows(store.readings.read())] == [
        (1, "2025-01-31 15:00", 60, "night", "2025-01-01"),
        (1, "2025-01-31 20:00", 61.5, "night", "2025-01-01"),
        (1, "2025-01-31 21:00", 75, "day", "2025-01-01"),
        (1, "2025-02-01 11:00", 75, "day", "2025-02-01"),
        (1, "2025-02-01 12:00", 66, "night", "2025-02-01"),
        (1, "2025-02-01 14:00", 70, "night", "2025-02-01"),
        (1, "2025-02-01 15:00", 70, "night", "2025-02-01"),
        (1, "2025-02-01 21:00", 75, "day", "2025-02-01"),
        (1, "2025-02-02 12:00", 64.13, "night", "2025-02-01"),
        (1, "2025-02-02 14:00", 62, "night", "2025-02-01"),
        (1, "2025-02-02 15:00", 65, "night", "2025-02-01"),
        (2, "2025-01-31 15:00", 58, "night", "2025-01-01"),
        (2, "2025-02-01 00:00", 68, "day", "2025-02-01"),
    ]


def test_every_file_and_sheet_is_logged(store):
    assert dict(
        collect_sorted_rows(store.read_log(load.FILES_LOG), "path", "status")
    ) == {
        "2025-02.xlsx": "ok",
        "cut.xlsx": "unreadable",
        "empty.xlsx": "unreadable",
        "notes.xlsx": "empty",
        "twice.xlsx": "repeated_key",
        "~$2025-02.xlsx": "ignored",
    }
    sheet_counts_df = store.read_log(load.SHEETS_LOG).filter("path = '2025-02.xlsx'")
    assert collect_sorted_rows(sheet_counts_df, "sheet", "n_hourly", "n_daily") == [
        ("blank", 0, 0),
        ("성수(시간별)", 11, 2),
        ("시청 (시간별)", 2, 1),
        ("안내", 0, 0),
    ]


def test_peak_report_breaks_ties_by_earliest_hour(store):
    assert collect_sorted_rows(
        peaks.peak_report(store.hourly.read(), station_id=1)
    ) == [
        (1, "day_peak", "2025-02-01", 6, 75),
        (1, "day_peak", "2025-02-02", 6, 75),
        (1, "day_peak", "2025-02-03", 0, 65),
        (1, "global_peak", "2025-02-01", 6, 75),
    ]


def test_monthly_levels_by_utc_and_by_local_month(store):
    def collect_monthly_leq(zone):
        rows = collect_sorted_rows(
            levels.monthly_leq(store.readings.read(), store.stations.read(), zone)
        )
        return [round(leq, 4) for *_, leq in rows]

    assert collect_monthly_leq("UTC") == [70.5481, 70.7263, 58, 68]
    assert collect_monthly_leq("Asia/Seoul") == [70.6784, 65.4036]


def test_marker_average_is_rounded_half_to_even(store):
    markers_df = layers.build_station_markers(
        layers.station_summary(store.stations.read(), store.daily.read())
    )
    assert collect_sorted_rows(markers_df, "label") == [
        ("<b>성수</b><br>🌞 Day: 72.7 dB<br>🌙 Night: 69.6 dB<br>📊 Average: 71.2 dB",),
        ("<b>시청</b><br>🌞 Day: 70.3 dB<br>🌙 Night: 70.2 dB<br>📊 Average: 70.2 dB",),
    ]


def test_incremental_load_preserves_ids_and_rows_and_upserts_only_non_empty_cells(
    spark, tmp_path
):
    store = load_february(spark, tmp_path)
    initial_rows = collect_sorted_rows(store.readings.rows())
    incremental_files = {
        "2025-01.xlsx": {"강남": [["측정일", 12], ["2025-01-15", 55]]},
        "2025-02.xlsx": FEBRUARY_SHEETS,
        "2025-02_r2.xlsx": {
            "성수": [["측정일", 1, 6, "낮", "밤"], ["2025-02-01", 63, None, 80, None]]
        },
    }
    store = load.load_folder(
        spark,
        drop(tmp_path / "second", incremental_files),
        store.location,
        LoadOptions(as_of=SECOND_LOAD),
    )

    updated_row, *unchanged_rows, inserted_row = collect_sorted_rows(
        store.readings.rows()
    )
    assert updated_row == (initial_rows[0][0], 1, "2025-01-31 15:00", 63, "night")
    assert unchanged_rows == initial_rows[1:]
    assert inserted_row[1:] == (3, "2025-01-15 02:00", 55, "day")
    assert collect_sorted_rows(store.hourly.rows())[0] == (
        1,
        "2025-02-01 00:00",
        1,
        63,
        "2025-03-01 00:00",
        "2025-03-02 00:00",
    )
    assert collect_sorted_rows(store.daily.rows())[0] == (
        1,
        "2025-02-01",
        72.5,
        69.4,
        "2025-03-01 00:00",
        "2025-03-02 00:00",
    )


def test_late_arriving_older_file_does_not_overwrite_correction(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store")).create()
    checkpoint = tmp_path / "checkpoint"

    def write_workbook(name, modified_at, *levels_by_hour):
        drop(
            tmp_path / "drop",
            {name: {"성수": [["측정일", 1, 2], ["2025-02-01", *levels_by_hour]]}},
        )
        os.utime(tmp_path / "drop" / name, (modified_at.timestamp(),) * 2)

    def process_available_files():
        watch_folder(store, str(tmp_path / "drop"), str(checkpoint))

    write_workbook("a correction.xlsx", datetime(2025, 6, 1), 63)
    process_available_files()
    write_workbook("z original.xlsx", datetime(2025, 3, 1), 60, 61)
    delete_last_commit(checkpoint)
    process_available_files()
    assert collect_sorted_rows(
        store.hourly.rows(), "ts_hour_kst", "n_samples", "laeq"
    ) == [
        ("2025-02-01 00:00", 1, 63),
        ("2025-02-01 01:00", 1, 61),
    ]


@pytest.mark.parametrize("failing", ["hourly", "daily"])
def test_rerun_completes_load_after_final_write_fails(
    spark, store, tmp_path, monkeypatch, failing
):
    def raise_connection_error(*_args, **_kwargs):
        raise ConnectionError

    folder = drop(tmp_path / "drop", {"2025-02.xlsx": FEBRUARY_SHEETS})
    failing_store = Store(spark, str(tmp_path / "store"))
    monkeypatch.setattr(
        getattr(failing_store, failing), "upsert", raise_connection_error
    )
    with pytest.raises(ConnectionError):
        load.load_workbooks(
            failing_store,
            read_folder_files(spark, folder),
            LoadOptions(as_of=FIRST_LOAD),
        )
    recovered_store = load.load_folder(
        spark, folder, failing_store.location, LoadOptions(as_of=FIRST_LOAD)
    )
    assert list(map(collect_sorted_rows, recovered_store.snapshot())) == list(
        map(collect_sorted_rows, store.snapshot())
    )
