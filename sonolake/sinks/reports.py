"""Per-station reports as CSV files or XLSX sheets, written in parallel.

Each station's rows are split into *pages* that fit in a sheet. A CSV report has one file per page. An XLSX
report has one sheet per page, with adjacent station ids grouped into a workbook. The report folder also
contains a JSON index of each page's station, file, title and row count. The ``_complete`` manifest lists the
output files and is written last; a report without it is incomplete.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, TimestampNTZType

from sonolake import filesystem
from sonolake.functions.clock import MICROS_PER_DAY, wall_clock_micros
from sonolake.operators.joins import (
    needs_dedicated_partition,
    spread,
    repartition_skewed_groups,
)
from sonolake.operators.merges import hint_hash_join
from sonolake.operators.numbering import number_rows, number_rows_within
from sonolake.operators.reports import Report
from sonolake.scratch import ScratchDir
from sonolake.sinks import files
from sonolake.sinks.output import prepare_output_path
from sonolake.task_folder import resolve_task_folder

# A sheet is limited to 1,048,576 rows, including the header, and its name to 31 characters.
MAX_ROWS_PER_PAGE = 1_048_575
_MAX_TITLE_LENGTH = 31
_INVALID_TITLE_CHARS = r"[\[\]:*?/\\'\p{Cc}\x{FFFE}-\x{10FFFF}]"
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

# The Excel serial date of 1970-01-01, and the earliest serial date that is reliable.
_UNIX_EPOCH_SERIAL = 25_569
_MIN_DATE_SERIAL = 61

_TEXT_CELL = '<c t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>'
_NUMBER_CELL = "<c><v>{}</v></c>"
_DATE_CELL = '<c s="1"><v>{}</v></c>'
_TIME_CELL = '<c s="2"><v>{}</v></c>'

_STATIONS_PER_WORKBOOK = 50
_STATIONS_PER_FOLDER = 5_000

_SIGN_BIT = -(2**63)

_PAGE_KEY = ["station_id", "page"]
_INDEX_SCHEMA = "station_id bigint, name string, page bigint, rows_before bigint, n_rows bigint, title string, file string"
_INDEX_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def write_report(
    report: Report,
    stations: DataFrame,
    folder: str,
    file_format: str = "xlsx",
    page_rows: int = MAX_ROWS_PER_PAGE,
) -> str:
    """Write a report for all registered stations, overwriting any existing one, and return its folder.

    Stations without rows get only a header. Rows with unregistered station ids are dropped. The report is
    staged next to its destination, so the existing report stays intact until the new one is complete.
    """
    if file_format not in ("csv", "xlsx"):
        raise ValueError(f"Unknown report format: {file_format}")
    spark = stations.sparkSession
    is_csv = file_format == "csv"
    path = prepare_output_path(spark, folder, report.name)
    encode = files.encode_text if is_csv else files.encode_workbook
    with ScratchDir(spark, folder) as staging_dir, ScratchDir(spark) as scratch:
        staging_path = staging_dir.new_path(report.name)
        ranked_stations = number_rows(
            stations.select("station_id", "name"),
            ["station_id"],
            "rank",
            scratch,
            after=-1,
        )
        _write_index(
            _assign_pages_to_files(
                _count_pages(report, ranked_stations, page_rows), is_csv, page_rows
            ),
            staging_path,
        )
        partitioned_df = _repartition_by_file(
            report, read_index(spark, staging_path), page_rows, scratch
        )
        write_partition = partial(
            files.write_files, resolve_task_folder(spark, staging_path), encode
        )
        _render_lines(report, partitioned_df, is_csv).mapInArrow(
            write_partition, "file string"
        ).write.text(f"{staging_path}/_complete")
        _publish_report(spark, staging_path, path)
    return path


def _write_index(index: DataFrame, path: str) -> None:
    writer = index.withColumn("content", F.lit("index")).write.partitionBy("content")
    writer.options(**_INDEX_OPTIONS).json(path, "overwrite")
    filesystem.make_directory(index.sparkSession, _index_path(path))


def _publish_report(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a staged report to ``path``. Writing the index clears any existing report; ``_complete`` is moved last."""
    if not filesystem.exists(spark, path):
        filesystem.move(spark, staging_path, path)
        return
    _write_index(read_index(spark, staging_path), path)
    for name in sorted(
        filesystem.list_child_names(spark, staging_path)
        - filesystem.list_child_names(spark, path),
        reverse=True,
    ):
        filesystem.move(spark, f"{staging_path}/{name}", f"{path}/{name}")


def _count_pages(report: Report, stations: DataFrame, page_rows: int) -> DataFrame:
    row_counts = stations.join(
        report.rows.groupBy("station_id").count(), "station_id", "left"
    )
    pages = row_counts.fillna(0).selectExpr(
        "*", f"explode(sequence(0, greatest(count - 1, 0) div {page_rows})) AS page"
    )
    row_range_exprs = (
        f"page * {page_rows} AS rows_before",
        f"least(count - rows_before, {page_rows}) AS n_rows",
    )
    return pages.selectExpr("station_id", "name", "rank", "page", *row_range_exprs)


def _assign_pages_to_files(pages: DataFrame, is_csv: bool, page_rows: int) -> DataFrame:
    """Assign each page a ``file`` and a ``title``. Titles are prefixed with the station id to keep them unique.

    Stations are bucketed into workbooks and folders by id ``rank``, so buckets fill up even when ids are sparse.
    """
    folder, workbook = (
        F.expr(f"'{stem}_' || string(rank div {size} + 1)")
        for stem, size in (
            ("folder", _STATIONS_PER_FOLDER),
            ("workbook", _STATIONS_PER_WORKBOOK),
        )
    )

    def add_part_suffix(stem: Column, part_index: Column) -> Column:
        return F.concat_ws(".", stem, F.when(part_index > 0, part_index + 1))

    label = add_part_suffix(F.col("station_id"), F.col("page"))
    title = F.substring(
        F.concat_ws(" ", label, F.regexp_replace("name", _INVALID_TITLE_CHARS, "_")),
        1,
        _MAX_TITLE_LENGTH,
    )
    if is_csv:
        file_name = F.concat(label, F.lit(".csv"))
    else:
        workbook_window = Window.partitionBy(workbook).orderBy(*_PAGE_KEY)
        workbook_part = F.floor(
            (F.sum("n_rows").over(workbook_window) - F.col("n_rows")) / page_rows
        )
        file_name = F.concat(add_part_suffix(workbook, workbook_part), F.lit(".xlsx"))
    return pages.withColumns(
        {"title": F.rtrim(title), "file": F.concat_ws("/", folder, file_name)}
    ).drop("rank")


def _repartition_by_file(
    report: Report, pages: DataFrame, page_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Union the data rows with one header row per page and repartition by ``file_no``.

    Each large file is sorted and written in its own partition, so task size does not grow with the number of large files.
    """
    file_sizes = pages.groupBy("file").agg(F.sum(F.col("n_rows") + 1).alias("n_lines"))
    is_large = needs_dedicated_partition(F.col("n_lines"))
    n_large, n_other_lines = file_sizes.agg(
        F.count_if(is_large), F.sum(F.when(~is_large, F.col("n_lines")))
    ).first()
    file_no = F.xxhash64("file").bitwiseOR(_SIGN_BIT)
    if n_large:
        large_files = number_rows(
            file_sizes.filter(is_large).select("file"),
            ["file"],
            "file_no",
            scratch,
            after=-1,
        )
        pages = pages.join(hint_hash_join(large_files, n_large), "file", "left")
        file_no = F.coalesce("file_no", file_no)
    pages = pages.withColumn("file_no", file_no)
    headers = pages.select(*_PAGE_KEY, "file_no", "file", "title")
    rows_with_headers = _paginate(report, pages, page_rows, scratch).unionByName(
        headers, allowMissingColumns=True
    )
    return repartition_skewed_groups(
        rows_with_headers, "file_no", n_large, n_other_lines or 0
    )


def _paginate(
    report: Report, pages: DataFrame, page_rows: int, scratch: ScratchDir
) -> DataFrame:
    """Add ``page`` and ``file_no`` to each report row.

    Only multi-page stations need row numbering. The page lookup is hinted to avoid a shuffle by station,
    which would cause skew by sending all rows of a high-frequency station to one task.
    """
    rows = report.rows.select(
        *dict.fromkeys(("station_id", *report.order, *report.header))
    )
    multi_page_rows_expr = "sum(if(page > 0, n_rows, 0) + if(page = 1, rows_before, 0))"
    counts = pages.selectExpr(
        "count(*)", "count_if(page > 0)", multi_page_rows_expr
    ).first()
    n_pages, n_overflow_pages, n_multi_page_rows = (count or 0 for count in counts)
    page_lookup = pages.select(*_PAGE_KEY, "file_no")
    if not n_overflow_pages:
        return rows.join(hint_hash_join(page_lookup, n_pages), "station_id")
    multi_page_stations = hint_hash_join(
        pages.filter("page = 1").select("station_id"), n_overflow_pages
    )
    single_page_lookup, multi_page_lookup = (
        page_lookup.join(multi_page_stations, "station_id", how)
        for how in ("anti", "semi")
    )
    multi_page_rows = rows.join(multi_page_stations, "station_id", "semi")
    numbered_rows = number_rows_within(
        multi_page_rows,
        ["station_id"],
        report.order,
        "page",
        scratch,
        n_multi_page_rows,
    )
    paginated_rows = numbered_rows.withColumn(
        "page", F.expr(f"(page - 1) div {page_rows}")
    )
    single_page_rows = rows.join(
        hint_hash_join(single_page_lookup, n_pages), "station_id"
    )
    return single_page_rows.unionByName(
        paginated_rows.join(
            hint_hash_join(multi_page_lookup, 2 * n_overflow_pages), _PAGE_KEY
        )
    )


def _render_lines(report: Report, partitioned_df: DataFrame, is_csv: bool) -> DataFrame:
    """Render headers and rows as text, sorted within each file. Rendering happens after the shuffle."""
    fields = [partitioned_df.schema[name] for name in report.header]
    sorted_df = partitioned_df.sortWithinPartitions(
        "file_no", *_PAGE_KEY, F.col("file").isNull(), *report.order
    )
    if is_csv:
        header = F.lit(",".join(report.header) + "\n")
        line = _format_csv_line(fields)
    else:
        header = F.lit(
            f"<row>{''.join(_TEXT_CELL.format(name) for name in report.header)}</row>"
        )
        cells = (
            F.coalesce(_format_sheet_cell(field), F.lit("<c/>")) for field in fields
        )
        line = F.concat(F.lit("<row>"), *cells, F.lit("</row>"))
    return sorted_df.select(
        "file",
        "title",
        F.when(F.col("file").isNull(), line).otherwise(header).alias("line"),
    )


def _format_csv_line(fields: list[StructField]) -> Column:
    def build_field_expr(field: StructField) -> str:
        if isinstance(field.dataType, StringType):
            return f"""coalesce('"' || replace(`{field.name}`, '"', '""') || '"', '')"""
        return f"coalesce(string(`{field.name}`), '')"

    return F.expr(" || ',' || ".join(map(build_field_expr, fields)) + r" || '\n'")


def _fill_template(template: str, value: Column) -> Column:
    prefix, suffix = template.split("{}")
    return F.concat(F.lit(prefix), value.cast("string"), F.lit(suffix))


def _format_text_cell(text: Column) -> Column:
    """Render a text cell, encoding invalid XML characters and underscores that start escape-like text as ``_xHHHH_``."""
    encoded = F.aggregate(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_INVALID_XML_CHARS), 0)),
        F.regexp_replace(text, "_(?=x[0-9a-fA-F]{4})", "_x005F_"),
        lambda acc, char: F.replace(
            acc, char, F.format_string("_x%04X_", F.ascii(char))
        ),
    )
    escaped = F.when(text.rlike(f"_x|{_INVALID_XML_CHARS}"), encoded).otherwise(text)
    for character, entity in {
        "&": "&amp;",
        "<": "&lt;",
        ">": "&gt;",
        "\r": "&#13;",
    }.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return _fill_template(_TEXT_CELL, escaped)


def _format_sheet_cell(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return _format_text_cell(value)
    if isinstance(field.dataType, DateType):
        serial = F.unix_date(value) + _UNIX_EPOCH_SERIAL
        template = _DATE_CELL
    elif isinstance(field.dataType, TimestampNTZType):
        serial = wall_clock_micros(value) / MICROS_PER_DAY + _UNIX_EPOCH_SERIAL
        template = _TIME_CELL
    else:
        return _fill_template(_NUMBER_CELL, value)
    return F.when(
        serial >= _MIN_DATE_SERIAL, _fill_template(template, serial)
    ).otherwise(_format_text_cell(value.cast("string")))


def _index_path(path: str) -> str:
    return f"{path}/content=index"


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a report's page index."""
    return spark.read.json(_index_path(path), _INDEX_SCHEMA)


def _read_binary_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )


def read_csv_report(report: Report, path: str) -> DataFrame:
    """Read a CSV report as ``station_id``, per-station ``row_no``, station ``name`` and the report columns."""
    spark = report.rows.sparkSession
    pages = spread(
        read_index(spark, path).select("station_id", "name", "rows_before", "file"),
        "file",
    )
    schema = "station_id bigint, name string, row_no bigint, " + ", ".join(
        f"`{name}` string" for name in report.header
    )
    rows = pages.mapInArrow(
        partial(files.read_csv_pages, resolve_task_folder(spark, path), report.header),
        schema,
    )
    typed_columns = (
        F.col(name).cast(report.rows.schema[name].dataType) for name in report.header
    )
    return rows.select("station_id", "row_no", "name", *typed_columns)


def count_xlsx_report(spark: SparkSession, path: str) -> DataFrame:
    """Count the data rows per station in an XLSX report."""
    workbooks = _read_binary_files(spark, path, "*.xlsx").select("content")
    sheets = workbooks.mapInArrow(
        files.count_sheet_rows, "title string, n_lines bigint"
    )
    indexed_sheets = sheets.join(read_index(spark, path), "title")
    return indexed_sheets.groupBy("station_id", "name").agg(
        F.sum(F.col("n_lines") - 1).alias("n_rows")
    )
