"""Executor-side report I/O: stream lines rendered and sorted by Spark into files, and read the files back."""

from __future__ import annotations

import io
import itertools
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from sonolake.shipping import register_module_by_value
from sonolake.task_folder import TaskFolder

register_module_by_value(__name__)

# The pages of one file, as (title, byte chunks of rendered lines) pairs.
Pages = Iterable[tuple[str, Iterable[pa.Buffer]]]

# Each parsed page allocates its own buffers regardless of row count, so batches are also capped by page count.
_ROWS_PER_BATCH, _PAGES_PER_BATCH = 50_000, 200

# Constants defined by the Office Open XML standard (ECMA-376).
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"


def encode_text(stream: BinaryIO, pages: Pages) -> None:
    for _, chunks in pages:
        for chunk in chunks:
            stream.write(chunk)


def encode_workbook(stream: BinaryIO, pages: Pages) -> None:
    """Write pages of ``<row>`` elements as the sheets of a workbook."""
    titles = {}
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for sheet_id, (title, chunks) in enumerate(pages, 1):
            titles[sheet_id] = title
            with archive.open(f"xl/worksheets/sheet{sheet_id}.xml", "w") as sheet:
                sheet.write(
                    f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}"><sheetFormatPr defaultRowHeight="15" '.encode()
                )
                sheet.write(b'defaultColWidth="20"/><sheetData>')
                for chunk in chunks:
                    sheet.write(chunk)
                sheet.write(b"</sheetData></worksheet>")
        for name, xml in _build_workbook_parts(titles).items():
            archive.writestr(name, _XML_DECLARATION + xml)


def _build_workbook_parts(titles: dict[int, str]) -> dict[str, str]:
    """Build all workbook XML parts except the worksheets. Cell style 1 formats dates and style 2 timestamps."""

    def build_relationships(targets: dict[str, tuple[str, str]]) -> str:
        items = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for rel_id, (kind, target) in targets.items()
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(items)}</Relationships>'

    sheet_rels = {
        f"rId{sheet_id}": ("worksheet", f"worksheets/sheet{sheet_id}.xml")
        for sheet_id in titles
    }
    workbook_rels = {**sheet_rels, "rId0": ("styles", "styles.xml")}
    part_types = [("sheet.main", "workbook.xml"), *workbook_rels.values()]
    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{kind}+xml"/>'
        for kind, part in part_types
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(title)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, title in titles.items()
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": build_relationships(
            {"rId1": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(workbook_rels),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
            '<numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
            '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts><fills count="2">'
            '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
            '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf numFmtId="0"/></cellStyleXfs>'
            '<cellXfs count="3"><xf numFmtId="0" xfId="0"/><xf numFmtId="164" xfId="0" applyNumberFormat="1"/>'
            '<xf numFmtId="165" xfId="0" applyNumberFormat="1"/></cellXfs></styleSheet>'
        ),
    }


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, str, pa.Buffer]]:
    """Concatenate consecutive lines of a page into buffers. Only a page's first line has a non-null file and title."""
    file = title = None
    for batch in batches:
        offsets = sorted(
            {
                0,
                batch.num_rows,
                *pc.indices_nonzero(batch["file"].is_valid()).to_pylist(),
            }
        )
        lines = batch["line"].cast(pa.large_binary())
        line_groups = pa.LargeListArray.from_arrays(np.array(offsets), lines)
        for start, chunk in zip(
            offsets,
            pc.binary_join(line_groups, pa.scalar(b"", lines.type)),
            strict=False,
        ):
            if batch["file"][start].is_valid:
                file = batch["file"][start].as_py()
                title = batch["title"][start].as_py()
            yield file, title, chunk.as_buffer()


def write_files(
    folder: TaskFolder,
    encode: Callable[[BinaryIO, Pages], None],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each file to a unique hidden temporary path, then move it to its final path.

    Task retries are idempotent, and a failed task leaves no partially written report file.
    """
    filesystem, root = folder.open()
    for file, file_chunks in itertools.groupby(
        _iter_chunks(batches), key=lambda chunk: chunk[0]
    ):
        parent = posixpath.dirname(f"{root}/{file}")
        temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            by_title = itertools.groupby(file_chunks, key=lambda chunk: chunk[1])
            encode(
                stream,
                (
                    (title, (data for _, _, data in page_chunks))
                    for title, page_chunks in by_title
                ),
            )
        filesystem.move(temp_path, f"{root}/{file}")
        yield pa.record_batch({"file": [file]})


def _iter_csv_tables(
    folder: TaskFolder, header: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield one table per CSV page. Unquoted empty fields become nulls; quoted ones become empty strings."""
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(header, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    filesystem, root = folder.open()
    for batch in batches:
        for i, page in enumerate(batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{page['file']}") as stream:
                content = stream.read_buffer()
            read_options = csv.ReadOptions(use_threads=False, block_size=len(content))
            table = csv.read_csv(
                pa.BufferReader(content), read_options, None, convert_options
            )
            station_columns = {
                name: pa.repeat(batch[name][i], table.num_rows)
                for name in ("station_id", "name")
            }
            row_no = page["rows_before"] + 1 + np.arange(table.num_rows)
            yield pa.table(
                {
                    **station_columns,
                    "row_no": row_no,
                    **{name: table[name] for name in header},
                }
            )


def read_csv_pages(
    folder: TaskFolder, header: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the listed CSV files as strings, adding the station and row number that a split-based reader would lose.

    Files are opened one at a time, and rows are yielded as soon as a batch is full.
    """
    buffered_pages, n_rows = [], 0
    for page in _iter_csv_tables(folder, header, batches):
        buffered_pages.append(page)
        n_rows += page.num_rows
        if n_rows >= _ROWS_PER_BATCH or len(buffered_pages) >= _PAGES_PER_BATCH:
            yield from pa.concat_tables(buffered_pages).combine_chunks().to_batches(
                _ROWS_PER_BATCH
            )
            buffered_pages, n_rows = [], 0
    if buffered_pages:
        yield from pa.concat_tables(buffered_pages).combine_chunks().to_batches()


def count_sheet_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the title and row count of each sheet written by ``encode_workbook``."""
    for batch in batches:
        for content in batch["content"]:
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                sheets = ElementTree.fromstring(
                    archive.read("xl/workbook.xml")
                ).findall("{*}sheets/{*}sheet")
                parts = (
                    archive.read(f"xl/worksheets/sheet{sheet.get('sheetId')}.xml")
                    for sheet in sheets
                )
                counts = [part.count(b"</row>") for part in parts]
            yield pa.record_batch(
                {"title": [sheet.get("name") for sheet in sheets], "n_lines": counts}
            )
