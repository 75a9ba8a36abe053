"""Test exported report files and map layers, bypassing the library's own readers where possible."""

import csv
import json
import re
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sonolake import schemas
from sonolake.jobs import publish
from sonolake.operators import layers, reports
from sonolake.sinks.files import read_csv_pages
from sonolake.sinks.output import write_output
from sonolake.sinks.reports import (
    count_xlsx_report,
    read_csv_report,
    read_index,
    write_report,
)
from sonolake.sources.folder import TableFolder
from sonolake.sources.xlsx import read_workbook
from sonolake.task_folder import resolve_task_folder
from tests import awkward
from tests.builders import make_df, collect_sorted_rows

STATIONS = [(1, "성수"), (2, "silent")]
READINGS = [
    (5, 1, "2025-01-31 15:00", 60, "a <&> b"),
    (3, 1, "2025-02-01 11:00", -99.9, None),
    (7, 1, "1899-01-01 00:00", 70.5, "bell\x07"),
    (4, 99, "2025-02-01 11:00", 50, "day"),
]


def read_sheets(folder: Path) -> dict[str, list]:
    sheets = [
        sheet
        for path in folder.rglob("*.xlsx")
        for sheet in read_workbook(path.read_bytes())
    ]
    assert len({title.casefold() for title, _ in sheets}) == len(sheets)
    assert all(
        [row_idx for row_idx, _ in rows] == list(range(len(rows))) for _, rows in sheets
    )
    return {title: [cells for _, cells in rows] for title, rows in sheets}


@pytest.fixture
def small_report(spark):
    return reports.readings_report(make_df(spark, schemas.READINGS, READINGS)), make_df(
        spark, schemas.STATIONS, STATIONS
    )


def test_sheets_contain_header_and_typed_cells_in_load_order(small_report, tmp_path):
    write_report(*small_report, str(tmp_path / "out 100%"))
    header = ["ts_utc", "db_level", "part_of_day", "src_month"]
    assert read_sheets(tmp_path) == {
        "1 성수": [
            header,
            ["2025-02-01 11:00:00", "-99.90", None, "2025-02-01 00:00:00"],
            ["2025-01-31 15:00:00", "60.00", "a <&> b", "2025-01-01 00:00:00"],
            ["1899-01-01 00:00:00", "70.50", "bell\x07", "1899-01-01"],
        ],
        "2 silent": [header],
    }


def test_stations_with_sparse_ids_share_workbooks(spark, small_report, tmp_path):
    stations = make_df(
        spark, schemas.STATIONS, [(i * 1_000_003, str(i)) for i in range(-5, 55)]
    )
    write_report(small_report[0], stations, str(tmp_path))
    assert [
        len(read_workbook(path.read_bytes()))
        for path in sorted(tmp_path.rglob("*.xlsx"))
    ] == [50, 10]


def test_special_characters_round_trip_through_xlsx(spark, tmp_path):
    texts = [
        "".join(map(chr, range(32))),
        "\ufffe\uffff😀",
        "_x0041_",
        "_x005F_x0007_",
        "_x0041\x01",
        "_x00",
        " a_x ",
    ]
    readings = make_df(
        spark,
        schemas.READINGS,
        [(n, 1, "2025-02-01", 60, text) for n, text in enumerate(texts)],
    )
    write_report(
        reports.readings_report(readings),
        make_df(spark, schemas.STATIONS, STATIONS),
        str(tmp_path),
    )
    assert [row[2] for row in read_sheets(tmp_path)["1 성수"][1:]] == texts


def test_failed_export_preserves_previous_report(spark, small_report, tmp_path):
    def snapshot_files():
        return {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    report, stations = small_report
    write_report(report, stations, str(tmp_path))
    before = snapshot_files()
    failing = report.rows.repartition(2).withColumn(
        "part_of_day", F.expr("string(raise_error('lost' || db_level))")
    )
    with pytest.raises(PySparkException, match="lost"):
        write_report(replace(report, rows=failing), stations, str(tmp_path))
    assert snapshot_files() == before and len(read_sheets(tmp_path)) == 2


def test_csv_files_contain_header_and_rows_in_load_order(small_report, tmp_path):
    write_report(*small_report, str(tmp_path), "csv", page_rows=2)
    header = ["ts_utc", "db_level", "part_of_day", "src_month"]
    assert {
        path.name: list(csv.reader(path.read_text().splitlines()))
        for path in tmp_path.rglob("*.csv")
    } == {
        "1.csv": [
            header,
            ["2025-02-01 11:00:00", "-99.90", "", "2025-02-01"],
            ["2025-01-31 15:00:00", "60.00", "a <&> b", "2025-01-01"],
        ],
        "1.2.csv": [header, ["1899-01-01 00:00:00", "70.50", "bell\x07", "1899-01-01"]],
        "2.csv": [header],
    }


def test_long_series_are_paginated_into_sheets_with_valid_names(
    spark, awkward_folder, tmp_path, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    tables = TableFolder(spark, awkward_folder)
    path = write_report(
        reports.readings_report(tables.readings),
        tables.stations,
        str(tmp_path),
        page_rows=50,
    )
    sheets = read_sheets(tmp_path)
    for title in sheets:
        assert (
            re.fullmatch(r"[^\[\]:*?/\\'\n]+", title)
            and len(title.encode("utf-16-le")) <= 62
        )
    index = collect_sorted_rows(
        read_index(spark, path), "station_id", "page", "title", "name"
    )
    readings = collect_sorted_rows(
        tables.readings, "reading_id", "station_id", "db_level"
    )
    assert {station: name for station, _, _, name in index} == awkward.NAMES
    for station in awkward.NAMES:
        pages = [
            sheets[title][1:]
            for station_id, _, title, _ in index
            if station_id == station
        ]
        assert [len(page) for page in pages] in ([0], [50, 50, 50])
        written = [float(row[1]) for page in pages for row in page]
        assert written == [
            level for _, station_id, level in readings if station_id == station
        ]
    assert {
        n_rows
        for (n_rows,) in collect_sorted_rows(count_xlsx_report(spark, path), "n_rows")
    } == {0, 150}


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text(st.sampled_from(" \t\r\n\0,\"\\#'a가\ufeff"), max_size=5),
        min_size=60,
        max_size=60,
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    rows = [
        (n, 1, "2025-01-01 00:00:00.000001", 60, text)
        for n, text in enumerate([*texts, "", " ", None], 1)
    ]
    report = reports.readings_report(make_df(spark, schemas.READINGS, rows))
    stations = make_df(spark, schemas.STATIONS, STATIONS)
    path = write_report(
        report, stations, str(tmp_path_factory.mktemp("csv")), "csv", page_rows=25
    )
    assert (
        collect_sorted_rows(
            read_csv_report(report, path), "row_no", "station_id", *report.header[:3]
        )
        == rows
    )


def assert_reads_lazily(spark, folder, n_pages, n_rows):
    """Assert that pages are read lazily by writing the last page only after the first batch is yielded."""
    names = [f"{i}.csv" for i in range(n_pages)]
    text = "laeq\n" + "60.00\n" * n_rows
    for name in names[:-1]:
        (folder / name).write_text(text)
    index = pa.record_batch(
        {
            "station_id": range(n_pages),
            "name": names,
            "rows_before": [0] * n_pages,
            "file": names,
        }
    )
    batches = read_csv_pages(
        resolve_task_folder(spark, str(folder)), ["laeq"], iter([index])
    )
    first_batch = next(batches)
    (folder / names[-1]).write_text(text)
    assert (
        pa.Table.from_batches([first_batch, *batches])["row_no"].to_pylist()
        == list(range(1, n_rows + 1)) * n_pages
    )


def test_large_csv_pages_are_read_lazily(spark, tmp_path):
    assert_reads_lazily(spark, tmp_path, n_pages=5, n_rows=30_000)


def test_small_csv_pages_are_read_lazily(spark, tmp_path):
    assert_reads_lazily(spark, tmp_path, n_pages=450, n_rows=2)


def test_export_overwrites_previous_report_and_preserves_unrelated_files(
    small_report, tmp_path
):
    report, stations = small_report
    (tmp_path / "notes.csv").write_text("mine")
    write_report(report, stations, str(tmp_path), "csv")
    write_report(report, stations.filter("station_id = 2"), str(tmp_path), "csv")
    assert sorted(path.name for path in tmp_path.rglob("*.csv")) == [
        "2.csv",
        "notes.csv",
    ]


def test_empty_registry_produces_empty_report_with_success_marker(
    spark, small_report, tmp_path
):
    report, stations = small_report
    assert count_xlsx_report(
        spark, write_report(report, stations.limit(0), str(tmp_path))
    ).isEmpty()
    assert (tmp_path / "readings" / "_complete" / "_SUCCESS").exists()


def test_write_output_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "daily").mkdir()
    (tmp_path / "daily" / "diary.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_output(spark.range(1), str(tmp_path), "daily")
    assert (tmp_path / "daily" / "diary.txt").read_text() == "mine"


def test_grid_export_partitions_by_month_and_removes_stale_partitions(
    spark, awkward_folder, tmp_path, set_conf
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    tables = TableFolder(spark, awkward_folder).snapshot()
    publish.export_monthly_grids(tables, str(tmp_path))
    assert (tmp_path / "monthly_grids" / "month=2023-10-01").exists()
    publish.export_monthly_grids(
        tables._replace(daily=tables.daily.limit(0)), str(tmp_path)
    )
    assert {path.name for path in tmp_path.glob("monthly_grids/month=*")} == {
        "month=2024-01-01",
        "month=2024-02-01",
    }


def test_map_layers_include_only_stations_with_coordinates(
    spark, awkward_folder, tmp_path
):
    def read_layer(name):
        return [
            json.loads(line)
            for path in (tmp_path / name).glob("*.json")
            for line in path.read_text().splitlines()
        ]

    publish.export_map_layers(
        TableFolder(spark, awkward_folder).snapshot(), str(tmp_path)
    )
    assert {marker["station_id"] for marker in read_layer("markers")} == set(
        awkward.NAMES
    ) - {7, 10, 11}
    assert [point["weight"] for point in read_layer("heat")] == [1] * (
        len(awkward.NAMES) - 3
    )
    assert [sorted(center) for center in read_layer("center")] == [
        ["center_lat", "center_lon"]
    ]


def test_network_center_is_mean_of_station_coordinates(spark):
    stations = make_df(
        spark,
        schemas.STATIONS,
        [(1, "a", (127.0, 37.0)), (2, "b", (128.0, 37.5)), (3, "c", None)],
    )
    assert collect_sorted_rows(layers.network_center(stations)) == [(37.25, 127.5)]
