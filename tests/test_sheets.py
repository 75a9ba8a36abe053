"""Test sheet layout detection and file validation against hand-computed results."""

from sonolake import schemas
from sonolake.operators import sheet_checks, sheets
from sonolake.sources.folder import TableFolder
from tests.builders import make_df, make_sheet_rows, collect_sorted_rows


def sheet_rows(spark, grids):
    return make_df(spark, schemas.SHEET_ROWS, make_sheet_rows("f.xlsx", grids))


def test_detects_sheet_layouts(spark):
    grids = {
        "last row searched": [["x"]] * 29 + [["측정일", 1]],
        "one row too late": [["x"]] * 30 + [["측정일", 1]],
        "marker in a title": [["x", "측정일자별 집계"], ["측정일", 1]],
        "marker over two cells": [["측정", "일"]],
        "site before date": [["측정소", "측정일", 2, "01", 2]],
        "preferred names": [[None, "측정일", "day", "NIGHT", "낮", "낮", " 밤"]],
    }
    assert collect_sorted_rows(
        sheets.describe_layouts(sheet_rows(spark, grids)).drop("path")
    ) == [
        ("last row searched", 29, 0, "1", None, None),
        ("marker in a title", 0, 1, "", None, None),
        ("marker over two cells", None, None, "", None, None),
        ("one row too late", None, None, "", None, None),
        ("preferred names", 0, 1, "", 4, 3),
        ("site before date", 0, 0, "1,2", None, None),
    ]


def test_period_search_uses_column_major_order(spark):
    grids = {
        "columns first": [["2025년 13월", "2024년 1월"], [], ["2025 년3월"]],
        "first match only": [["2025년 0월, 2025년 2월"]],
    }
    assert collect_sorted_rows(
        sheets.sheet_periods(sheet_rows(spark, grids)).drop("path")
    ) == [
        ("columns first", 2025, 3),
        ("first match only", None, None),
    ]


def test_reports_rejected_cells_with_reasons(spark):
    grid = [
        ["측정일", 1, 2, 3, "비고"],
        ["2025-02-01", " - ", 1000, "　", "text"],
        ["평균", "x"],
        [None, "x"],
    ]
    rejected = sheet_checks.find_rejected_cells(
        sheet_rows(spark, {"s": grid, "no hours": [["측정일"], ["평균"]]})
    )
    assert collect_sorted_rows(rejected.drop("path", "sheet")) == [
        (1, 1, " - ", "not_a_number"),
        (1, 2, "1000", "overflow"),
        (2, 0, "평균", "bad_date"),
    ]


def test_file_validation_flags_overflows_and_duplicate_keys(spark, awkward_folder):
    results = sheet_checks.validate_files(TableFolder(spark, awkward_folder).sheet_rows)
    by_path = {path: result for path, *result in collect_sorted_rows(results)}
    assert by_path["overflow.xlsx"] == ["overflow", 2, 2]
    assert by_path["repeated date.xlsx"] == ["repeated_key", 0, 2]
    assert by_path["repeated label.xlsx"] == ["repeated_key", 0, 1]
    assert by_path["repeated station.xlsx"] == ["repeated_key", 0, 1]
    assert by_path["split station.xlsx"] == ["ok", 0, 0]
    assert by_path["daily only.xlsx"] == ["ok", 0, 0]
