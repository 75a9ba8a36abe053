"""Helpers for building small test inputs from plain Python values."""

import io
import zipfile
from datetime import UTC, date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(f"{value:.{data_type.scale}f}")
    if pa.types.is_date(data_type) and isinstance(value, str):
        return date.fromisoformat(value)
    if pa.types.is_timestamp(data_type):
        ts = datetime.fromisoformat(value) if isinstance(value, str) else value
        return ts.replace(tzinfo=UTC) if data_type.tz else ts
    return value


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from rows, accepting numbers for decimals and ISO strings for dates and timestamps.

    Values for timezone-aware columns are interpreted as UTC. Omitted trailing values are null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {
            f.name: _coerce_value(value, f.type)
            for f, value in zip(arrow_schema, row, strict=False)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def _normalize_value(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return str(value.replace(tzinfo=None)).removesuffix(":00")
    return str(value) if isinstance(value, date) else value


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples in the format that ``make_df`` accepts."""
    records = (rows.select(*columns) if columns else rows).toArrow().to_pylist()
    tuples = (tuple(map(_normalize_value, record.values())) for record in records)
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def make_sheet_rows(path: str, sheets: dict[str, list[list]]) -> list[tuple]:
    """Build the ``sheet_rows`` records for one file."""
    return [
        (
            path,
            sheet,
            sheet_idx,
            row_idx,
            [None if cell is None else str(cell) for cell in cells],
        )
        for sheet_idx, (sheet, grid) in enumerate(sheets.items())
        for row_idx, cells in enumerate(grid)
    ]


def _build_relationships_xml(targets: list[tuple[str, str]]) -> str:
    elements = (
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(elements)}</Relationships>'


def make_raw_workbook(
    sheets: dict[str, str], strings: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build a workbook from raw XML fragments. Sheet files are numbered in reverse tab order."""
    parts = {
        f"tabs/{len(sheets) - n}.xml": rows for n, rows in enumerate(sheets.values())
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    targets = [
        *(("worksheet", part) for part in parts),
        ("sharedStrings", "/xl/strings.xml"),
        ("styles", "looks.xml"),
    ]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", _build_relationships_xml([("officeDocument", "xl/book.xml")])
        )
        archive.writestr("xl/_rels/book.xml.rels", _build_relationships_xml(targets))
        workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/book.xml", workbook_xml)
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>'
        )
        archive.writestr(
            "xl/looks.xml",
            f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
        )
        for part, rows in parts.items():
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
            )
    return buffer.getvalue()


def make_workbook(sheets: dict[str, list[list]]) -> bytes:
    """Build a workbook from one grid per sheet, writing cell values as inline strings."""

    def render_cell(value) -> str:
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
        )

    def render_rows(grid) -> str:
        return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in grid)

    return make_raw_workbook({name: render_rows(grid) for name, grid in sheets.items()})
