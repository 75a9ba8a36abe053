"""Read the cell values of an XLSX file as strings. All further interpretation happens in Spark."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import IO
from xml.etree import ElementTree

from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

Row = tuple[int, list[str | None]]

# Exceptions raised for a corrupt archive, malformed XML or a missing part.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# XLSX row and column limits, and the built-in number formats for dates and times (ECMA-376).
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = frozenset(
    (*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59))
)

# Literals and modifiers in a number format code: quoted and escaped text, colours and locales.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)

# XLSX escape sequence for characters that XML cannot represent. Excludes surrogates, which are not valid characters.
_ESCAPE = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def read_workbook(content: bytes) -> list[tuple[str, list[Row]]]:
    """Return each sheet's name and non-empty rows, in tab order. A corrupt file raises one of ``CORRUPT_FILE_ERRORS``."""
    return [(name, list(rows)) for name, rows in stream_sheets(content)]


def stream_sheets(content: bytes) -> Iterator[tuple[str, Iterator[Row]]]:
    """Like ``read_workbook``, but yield rows lazily. Consume a sheet's rows before advancing to the next sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        relationships = _read_relationships(archive, workbook_part)
        parts = dict(relationships.values())
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        if not workbook.tag.endswith("workbook"):
            raise ValueError("The document is no workbook")
        shared_strings, date_styles = [], set()
        if "sharedStrings" in parts:
            shared_strings = [
                _extract_text(item)
                for item in ElementTree.fromstring(archive.read(parts["sharedStrings"]))
            ]
        if "styles" in parts:
            date_styles = _find_date_styles(
                ElementTree.fromstring(archive.read(parts["styles"]))
            )
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            (rel_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
            with archive.open(relationships[rel_id][1]) as part:
                yield sheet.attrib["name"], _iter_rows(
                    part, shared_strings, date_styles, uses_1904_epoch
                )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship id of ``part`` to its type and its target path in the archive."""
    directory, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(directory, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _extract_text(item: ElementTree.Element) -> str:
    """Return the unescaped text of a string item, concatenating rich text runs and skipping phonetic hints."""
    text = "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of date and time cell styles, as strings to match a cell's ``s`` attribute."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            letter in format_code for letter in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(style_idx)
        for style_idx, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _format_date_serial(serial: str, uses_1904_epoch: bool) -> str:
    """Format a date serial as ``yyyy-MM-dd HH:mm:ss``, or return it unchanged if it is invalid or out of range."""
    try:
        days = float(serial)
        # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if uses_1904_epoch
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        return (epoch + timedelta(seconds=(days * 86400 + 0.5) // 1)).isoformat(" ")
    except (OverflowError, ValueError):
        return serial


def _column_index(letters: str) -> int:
    column_number = 0
    for letter in letters.upper():
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= _MAX_COLUMNS:
        raise ValueError(f"No such column: {letters}")
    return column_number - 1


def _iter_rows(
    part: IO[bytes],
    shared_strings: list[str],
    date_styles: set[str],
    uses_1904_epoch: bool,
) -> Iterator[Row]:
    """Yield a sheet's non-empty rows. A row or cell without a reference is placed after the previous one."""
    row_idx, col_idx_cache = -1, {}
    for _, row in ElementTree.iterparse(part):
        if not row.tag.endswith("}row"):
            continue
        row_idx = int(row.get("r", row_idx + 2)) - 1
        if not 0 <= row_idx < _MAX_ROWS:
            raise ValueError(f"No such row: {row_idx + 1}")
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        values = {}
        col_idx = -1
        for cell in row.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in col_idx_cache:
                col_idx_cache[letters] = _column_index(letters)
            col_idx = col_idx_cache[letters] if letters else col_idx + 1
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                value = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
            elif value and cell_type == "s":
                value = shared_strings[int(value)]
            elif value and cell_type == "n" and cell.get("s", "0") in date_styles:
                value = _format_date_serial(value, uses_1904_epoch)
            if value:
                values[col_idx] = value
        row.clear()
        if values:
            yield row_idx, list(map(values.get, range(max(values) + 1)))
