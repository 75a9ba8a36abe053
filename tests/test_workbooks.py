"""Tests for listing and decoding workbook files. The corrupt files are synthetic."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sonolake.plans import sheets
from sonolake.sources import workbooks
from sonolake.sources.drop_folder import read_folder_files
from sonolake.sources.xlsx import CORRUPT_FILE_ERRORS, read_workbook
from tests.builders import collect_sorted_rows, make_raw_workbook, make_workbook

STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy&quot;년&quot;\\ m"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; dB&quot;\\h"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)
STRINGS = "<si><t> a &amp; b </t></si><si><r><t>측정</t></r><r><t>일</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
SMALL_WORKBOOK = make_workbook({"s": [["a", None, "b"]], "empty": []})


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " a & b "),
        ('<c t="s"><v>1</v></c>', "측정일"),
        ('<c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>', "ab"),
        ("<c><v>6.50E1</v></c>", "6.50E1"),
        ('<c t="b" s="1"><v>1</v></c>', "1"),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ("<c><f>A2*2</f><v>58.1</v></c>", "58.1"),
        ('<c t="str" s="1"><f>A2</f><v>45292</v></c>', "45292"),
        ('<c s="1"><v>45292</v></c>', "2024-01-01 00:00:00"),
        ('<c s="2"><v>45292.999999</v></c>', "2024-01-02 00:00:00"),
        ('<c s="1"><v>59.5</v></c>', "1900-02-28 12:00:00"),
        ('<c s="1"><v>61</v></c>', "1900-03-01 00:00:00"),
        ('<c s="1"><v>1e99</v></c>', "1e99"),
        ('<c s="3"><v>65.5</v></c>', "65.5"),
        ('<c t="s"><v>2</v></c>', None),
        ('<c s="1"/>', None),
        ("<c><f>A2</f></c>", None),
    ],
)
def test_decodes_cell_text(cell, text):
    [(_, rows)] = read_workbook(
        make_raw_workbook({"s": f"<row>{cell}</row>"}, STRINGS, STYLES)
    )
    assert rows == ([(0, [text])] if text else [])


def test_supports_1904_date_system():
    content = make_raw_workbook(
        {"s": '<row><c s="1"><v>43830</v></c></row>'},
        "",
        STYLES,
        '<workbookPr date1904="true"/>',
    )
    assert read_workbook(content) == [("s", [(0, ["2024-01-01 00:00:00"])])]


def test_preserves_sparse_cell_positions_and_sheet_order():
    rows = '<row r="3"><c r="AA3"><v>1</v></c><c><v>2</v></c></row><row><c r="B4"><v>3</v></c></row>'
    assert read_workbook(make_raw_workbook({"z & y": rows, "a": ""})) == [
        ("z & y", [(2, [None] * 26 + ["1", "2"]), (3, [None, "3"])]),
        ("a", []),
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.integers(0, len(SMALL_WORKBOOK) - 1), st.binary(min_size=1, max_size=4))
def test_corrupt_workbook_raises_expected_error_or_decodes_unchanged(
    offset, random_bytes
):
    try:
        decoded_sheets = read_workbook(
            SMALL_WORKBOOK[:offset]
            + random_bytes
            + SMALL_WORKBOOK[offset + len(random_bytes) :]
        )
    except CORRUPT_FILE_ERRORS:
        return
    assert decoded_sheets == read_workbook(SMALL_WORKBOOK)


def test_inventory_reports_file_status_size_and_sheet_count(spark, tmp_path):
    folder = tmp_path / "drop 100% 소음"
    (folder / "old").mkdir(parents=True)
    files = {
        "a 수정본 (1)+%20.xlsx": (SMALL_WORKBOOK, "readable", 2),
        "cut.xlsx": (SMALL_WORKBOOK[:-40], "unreadable", None),
        "empty %41.xlsx": (b"", "unreadable", None),
        "broken sheet.xlsx": (make_raw_workbook({"s": "<row>"}), "unreadable", None),
        "_fix.xlsx": (SMALL_WORKBOOK, "readable", 2),
        ".dot[1]*{a,b}:.xlsx": (SMALL_WORKBOOK, "readable", 2),
        "old/_hidden": (b"", "ignored", None),
        "~$a.xlsx": (b"lock", "ignored", None),
        "a.XLSX": (SMALL_WORKBOOK, "ignored", None),
        "old/a.xlsx": (SMALL_WORKBOOK, "ignored", None),
    }
    for name, (content, *_) in files.items():
        (folder / name).write_bytes(content)
    assert collect_sorted_rows(
        workbooks.build_inventory(read_folder_files(spark, str(folder)))
    ) == sorted(
        (name, status, len(content), n_sheets)
        for name, (content, status, n_sheets) in files.items()
    )


def _decode_cells_with_regex(content: bytes):
    """Decode cells with regexes as a reference implementation. Supports only features used by the sample files."""

    def extract_text(xml):
        return html.unescape(
            "".join(re.findall(r"<t(?: [^>]*)?>(.*?)</t>", xml, re.DOTALL))
        )

    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL
        )
    ]
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(?:/xl/)?([^"]*)"',
            parts["_rels/workbook.xml.rels"],
        )
    )
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in parts["workbook.xml"]
        else datetime(1899, 12, 30)
    )
    sheet_refs = re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["workbook.xml"]
    )
    for sheet_idx, (name, rel_id) in enumerate(sheet_refs):
        cells = re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[targets[rel_id]], re.DOTALL
        )
        for column_letters, row, attrs, body in cells:
            value = (
                extract_text(body)
                if "inlineStr" in attrs
                else re.search("<v>(.*)</v>", body)[1]
            )
            if 't="s"' in attrs:
                value = shared_strings[int(value)]
            elif re.fullmatch(' s="[123]"', attrs):
                value = str(epoch + timedelta(seconds=round(float(value) * 86400)))
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(column_letters))
            )
            if value:
                yield sheet_idx, int(row) - 1, column - 1, html.unescape(name), value


def test_sample_scan_and_inventory_match_reference_decoder(
    spark, sample_folder, tmp_path
):
    expected_cells, expected_statuses = [], {}
    for file in pq.read_table(f"{sample_folder}/workbooks.parquet").to_pylist():
        path = file["path"]
        if not re.fullmatch(r"(?!~\$)[^/]*\.xlsx", path):
            expected_statuses[path] = "ignored"
        elif zipfile.is_zipfile(io.BytesIO(file["content"])):
            expected_statuses[path] = "readable"
            expected_cells += [
                (path, *cell) for cell in _decode_cells_with_regex(file["content"])
            ]
        else:
            expected_statuses[path] = "unreadable"
    assert collect_sorted_rows(
        sheets.workbook_scan(spark, sample_folder, str(tmp_path))
    ) == sorted(expected_cells)
    assert (
        dict(
            collect_sorted_rows(
                sheets.workbook_inventory(spark, sample_folder), "path", "status"
            )
        )
        == expected_statuses
    )
    reported_paths = pq.read_table(tmp_path / "unreadable_files")["path"].to_pylist()
    assert sorted(reported_paths) == sorted(
        path for path, status in expected_statuses.items() if status == "unreadable"
    )
