"""Select workbook files and decode them on the executors.

A *files* DataFrame has one row per file: its ``path`` relative to the landing directory, ``modified_at`` and ``content``.
When read from a real directory it also has ``n_bytes``, and ``content`` is null for files that were not opened.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.shipping import register_module_by_value
from sonolake.sources.xlsx import CORRUPT_FILE_ERRORS, stream_sheets

register_module_by_value(__name__)

# The extension of the files to load, and the prefix of the lock file created next to an open workbook.
WORKBOOK_SUFFIX = ".xlsx"
LOCK_FILE_PREFIX = "~$"

_DECODED_SCHEMA = "path string, n_sheets int, error string, sheet string, sheet_idx int, row_idx int, cells array<string>"
_DECODED_TYPES = (
    pa.string(),
    pa.int32(),
    pa.string(),
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.list_(pa.string()),
)
_DECODED_COLUMNS = [column.split()[0] for column in _DECODED_SCHEMA.split(", ")]
_ROWS_PER_BATCH = 10_000


def is_workbook() -> Column:
    """Return a predicate for the files to load: top-level workbooks, excluding lock files."""
    path = F.col("path")
    return (
        path.endswith(WORKBOOK_SUFFIX)
        & ~path.contains("/")
        & ~path.startswith(LOCK_FILE_PREFIX)
    )


def _make_file_row(
    path: str, n_sheets: int | None = None, error: str | None = None
) -> tuple:
    return path, n_sheets, error, None, None, None, None


def _iter_decoded_rows(
    path: str, content: bytes | None, with_cells: bool
) -> Iterator[tuple]:
    if content is None:
        raise OSError("The file is gone, forbidden or too large")
    n_sheets = 0
    for n_sheets, (sheet, rows) in enumerate(stream_sheets(content), 1):
        for row_idx, cells in itertools.chain([next(rows, (None, None))], rows):
            if with_cells:
                yield path, None, None, sheet, n_sheets - 1, row_idx, cells
    yield _make_file_row(path, n_sheets)


def _to_record_batches(rows: Iterable[tuple]) -> list[pa.RecordBatch]:
    columnar_chunks = (
        zip(*chunk, strict=True) for chunk in itertools.batched(rows, _ROWS_PER_BATCH)
    )
    return [
        pa.record_batch(list(map(pa.array, chunk, _DECODED_TYPES)), _DECODED_COLUMNS)
        for chunk in columnar_chunks
    ]


def _decode_file(
    path: str, should_decode: bool, content: bytes | None, with_cells: bool
) -> list[pa.RecordBatch]:
    """Decode one file, buffering its rows as compact Arrow batches until every sheet has parsed successfully."""
    try:
        return _to_record_batches(
            _iter_decoded_rows(path, content, with_cells)
            if should_decode
            else [_make_file_row(path)]
        )
    except CORRUPT_FILE_ERRORS as exc:
        return _to_record_batches(
            [_make_file_row(path, error=f"{type(exc).__name__}: {exc}")]
        )


def decode_workbooks(files_df: DataFrame, with_cells: bool = True) -> DataFrame:
    """Decode each workbook once. Use ``get_file_statuses`` and ``sheet_rows`` to split the result.

    The result has one row per file (with its sheet count, its error, or neither if ignored), one per non-empty
    sheet row, and one per empty sheet. A corrupt file produces no sheet rows and does not fail the job.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_row in zip(*batch.columns, strict=True):
                yield from _decode_file(
                    *(value.as_py() for value in file_row), with_cells
                )

    workbook_content = F.when(is_workbook(), F.col("content")).alias("content")
    return files_df.select(
        "path", is_workbook().alias("is_wanted"), workbook_content
    ).mapInArrow(decode_batches, _DECODED_SCHEMA)


def get_file_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return each file's ``status``: ``ignored``, ``unreadable`` (with an error) or ``readable`` (with a sheet count)."""
    status = F.when(F.col("n_sheets").isNotNull(), "readable").when(
        F.col("error").isNotNull(), "unreadable"
    )
    files_df = decoded_df.filter(F.col("sheet").isNull())
    return files_df.select(
        "path", "n_sheets", "error", status.otherwise("ignored").alias("status")
    )


def sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the non-empty rows of all sheets. An empty sheet yields a single row with a null ``row_idx``."""
    return decoded_df.filter(F.col("sheet").isNotNull()).select(
        "path", "sheet", "sheet_idx", "row_idx", "cells"
    )


def extract_sheet_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell."""
    cells_df = sheet_rows(decoded_df).select(
        "*", F.posexplode("cells").alias("col_idx", "cell")
    )
    return cells_df.filter(F.col("cell").isNotNull()).select(
        "path", "sheet_idx", "row_idx", "col_idx", "sheet", "cell"
    )


def build_inventory(files_df: DataFrame) -> DataFrame:
    """Return each file's size, sheet count and load status (``ignored``, ``unreadable`` or ``readable``)."""
    statuses_df = get_file_statuses(decode_workbooks(files_df, with_cells=False))
    size = (
        F.col("n_bytes")
        if "n_bytes" in files_df.columns
        else F.length("content").cast("bigint")
    )
    return (
        files_df.select("path", size.alias("n_bytes"))
        .join(statuses_df, "path")
        .select("path", "status", "n_bytes", "n_sheets")
    )
