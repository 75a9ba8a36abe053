"""Parse the publisher's wide-format sheets: title rows, a header, then one row per date with one column per hour.

Layouts can differ between sheets, so they are detected into a separate DataFrame and joined back to the
rows, and cells are accessed by position. All sheets of all files are parsed in a single query plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions import cells
from sonolake.functions.acoustics import READING_TYPE, from_hundredths
from sonolake.functions.clock import HOUR_LABELS
from sonolake.functions.columns import evaluate_once


@dataclass(frozen=True)
class SheetProfile:
    """Parsing configuration for a publisher's sheets. Keywords are case-sensitive literals.

    The header is the first of the top ``header_rows`` rows with a cell that contains one of ``header_words``.
    The date column is the leftmost whose header contains one of ``date_words``, falling back to the first. Day and
    night headers must match exactly and are listed in priority order. The Korean defaults mean "measurement date",
    "measurement", "time", "day" and "night".
    """

    header_words: Sequence[str] = ("측정일",)
    date_words: Sequence[str] = ("측정", "시간")
    day_headers: Sequence[str] = ("낮", "day", "Day", "DAY")
    night_headers: Sequence[str] = ("밤", "night", "Night", "NIGHT")
    header_rows: int = 30
    date_formats: Sequence[str] = cells.DATE_FORMATS


DEFAULT_PROFILE = SheetProfile()

# The largest levels that can be stored, in hundredths of a decibel.
MAX_READING = 99_999
MAX_DAILY_LEVEL = 999_999

SHEET_KEY = ["path", "sheet"]

# Rows are joined to their layout in blocks of this size, so that a very large sheet is split across many tasks.
_ROWS_PER_BLOCK = 512


def _block_index() -> Column:
    return F.expr(f"greatest(row_idx, 0) div {_ROWS_PER_BLOCK}")


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(
        lambda acc, keyword: acc | text.contains(keyword), keywords, F.lit(False)
    )


def header_rows(
    sheet_rows: DataFrame, profile: SheetProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return each sheet's header (the first of its top rows with a header keyword) and its row ``blocks``."""
    has_keyword = F.exists(
        "cells", lambda cell: _contains_any(cell, profile.header_words)
    )
    is_candidate = (F.col("row_idx") < profile.header_rows) & has_keyword
    header = F.struct(
        F.col("row_idx").alias("header_idx"), F.col("cells").alias("headers")
    )
    return (
        sheet_rows.filter(is_candidate | (_block_index() > 0))
        .groupBy(*SHEET_KEY)
        .agg(
            F.min(F.when(is_candidate, header)).alias("header"),
            F.collect_set(_block_index()).alias("blocks"),
        )
        .filter(F.col("header").isNotNull())
        .select(*SHEET_KEY, "header.*", "blocks")
    )


def _index_of(values: Column, target: object) -> Column:
    return (F.nullif(F.array_position(values, target), F.lit(0)) - 1).cast("int")


def find_date_column(headers: Column, keywords: Sequence[str]) -> Column:
    """Return the index of the leftmost header containing any of ``keywords``, or 0 if none matches."""
    return F.zeroifnull(
        _index_of(
            F.transform(headers, lambda header: _contains_any(header, keywords)), True
        )
    )


def parse_hour_labels(headers: Column, date_idx: Column) -> Column:
    """Return each column's hour label, or null for non-hour columns. The date column always gets null."""
    return F.transform(
        headers,
        lambda header, index: F.when(index != date_idx, cells.parse_hour_label(header)),
    )


def find_named_column(headers: Column, names: Sequence[str]) -> Column:
    """Return the index of the leftmost exact header match, trying ``names`` in order."""
    return F.coalesce(
        *(_index_of(headers, name) for name in names), F.lit(None).cast("int")
    )


def detect_layouts(
    sheet_rows: DataFrame, profile: SheetProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Detect the station name and column mapping of each sheet that has a header."""
    headers = F.col("headers")
    layout = F.struct(
        cells.clean_station_name("sheet").alias("station_name"),
        "date_idx",
        parse_hour_labels(headers, F.col("date_idx")).alias("hour_labels"),
        find_named_column(headers, profile.day_headers).alias("day_idx"),
        find_named_column(headers, profile.night_headers).alias("night_idx"),
    )
    date_idx = evaluate_once(find_date_column(headers, profile.date_words))
    sheet_headers = header_rows(sheet_rows, profile).withColumn("date_idx", date_idx)
    return sheet_headers.withColumn("layout", evaluate_once(layout)).select(
        *SHEET_KEY, "blocks", "header_idx", "layout.*"
    )


def describe_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return every sheet's layout in human-readable form. Sheets without a header have null indexes."""
    labels = F.array_sort(F.array_distinct(F.array_compact("hour_labels"))).cast(
        "array<string>"
    )
    layouts = (
        sheet_rows.select(*SHEET_KEY)
        .distinct()
        .join(detect_layouts(sheet_rows), SHEET_KEY, "left")
    )
    return layouts.select(
        *SHEET_KEY,
        "header_idx",
        "date_idx",
        F.concat_ws(",", labels).alias("hours"),
        "day_idx",
        "night_idx",
    )


def extract_body_rows(
    sheet_rows: DataFrame, profile: SheetProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the rows below each header with their sheet's layout and their parsed date, if any, as ``d_kst``."""
    block_layouts = (
        detect_layouts(sheet_rows, profile)
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )
    with_layout = sheet_rows.withColumn("block", _block_index()).join(
        block_layouts.hint("merge"), [*SHEET_KEY, "block"]
    )
    body_rows = with_layout.filter("row_idx > header_idx").drop("block")
    return body_rows.withColumn(
        "d_kst",
        evaluate_once(
            cells.parse_date(F.get("cells", "date_idx"), profile.date_formats)
        ),
    )


def extract_dated_rows(
    sheet_rows: DataFrame, profile: SheetProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Filter ``extract_body_rows`` to rows with a valid date, dropping footers, notes and repeated headers."""
    return extract_body_rows(sheet_rows, profile).filter(F.col("d_kst").isNotNull())


def _with_level(rows: DataFrame, output_col: str, index_col: str) -> DataFrame:
    """Add the level parsed from the cell at ``index_col``, in hundredths, or null if the cell has none."""
    parsed = rows.withColumn(
        output_col, evaluate_once(cells.parse_level(F.get("cells", index_col)))
    )
    return parsed.withColumn(output_col, cells.round_to_hundredths(output_col))


def _with_day_night_levels(rows: DataFrame) -> DataFrame:
    """Add ``day`` and ``night`` in hundredths, and the range check ``pair_fits``, which is null if either is null."""
    with_levels = _with_level(_with_level(rows, "day", "day_idx"), "night", "night_idx")
    is_in_range = f"if(day IS NULL OR night IS NULL, NULL, greatest(abs(day), abs(night)) <= {MAX_DAILY_LEVEL})"
    return with_levels.withColumn("pair_fits", F.expr(is_in_range))


def unpivot_hours(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per hour column, with the cell's level as ``hundredths``, or null if it has none."""
    exploded = rows.select(
        "*", F.posexplode("hour_labels").alias("col_idx", "hour_label")
    )
    return _with_level(
        exploded.filter(F.col("hour_label").isNotNull()), "hundredths", "col_idx"
    )


def extract_hourly_readings(
    sheet_rows: DataFrame, profile: SheetProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per hour cell with a level in the storable range. Dates and labels are not deduplicated."""
    levels = unpivot_hours(extract_dated_rows(sheet_rows, profile)).filter(
        F.abs("hundredths") <= MAX_READING
    )
    return levels.select(
        *SHEET_KEY,
        "row_idx",
        "col_idx",
        "station_name",
        "d_kst",
        "hour_label",
        from_hundredths("hundredths", READING_TYPE).alias("db_level"),
    )


def _day_night_columns() -> list[Column]:
    return [
        F.when(F.col("pair_fits"), from_hundredths(part)).alias(f"laeq_{part}")
        for part in ("day", "night")
    ]


def extract_day_night_levels(
    sheet_rows: DataFrame, profile: SheetProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the published day and night levels of each dated row where both are present and in range."""
    pairs = _with_day_night_levels(extract_dated_rows(sheet_rows, profile)).filter(
        "pair_fits"
    )
    return pairs.select(
        *SHEET_KEY, "row_idx", "station_name", "d_kst", *_day_night_columns()
    )


def parse_rows(
    sheet_rows: DataFrame, profile: SheetProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Parse each dated row's day-night pair and ``hours``, dropping rows that have neither.

    Each hour has a ``label``, a ``level`` in hundredths and a column ``index``. ``fitting`` is the subset of
    ``hours`` in the storable range.
    """
    raw_levels = F.transform("cells", lambda cell: cells.parse_level(cell))
    levels = F.transform(raw_levels, lambda level: cells.round_to_hundredths(level))
    indexes = F.sequence(F.lit(0), F.size("hour_labels") - 1)
    hours = F.filter(
        F.arrays_zip(
            F.col("hour_labels").alias("label"),
            levels.alias("level"),
            indexes.alias("index"),
        ),
        lambda hour: hour["label"].isNotNull() & hour["level"].isNotNull(),
    )
    return (
        _with_day_night_levels(extract_dated_rows(sheet_rows, profile))
        .withColumn("hours", evaluate_once(hours))
        .filter("size(hours) > 0 OR pair_fits IS NOT NULL")
        .withColumn(
            "fitting",
            F.expr(f"filter(hours, hour -> abs(hour.level) <= {MAX_READING})"),
        )
    )


def parse_sheets(
    sheet_rows: DataFrame, profile: SheetProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Parse sheets for loading, returning one *day row* per dated row with an hourly level or a day-night pair.

    ``slots`` holds the hourly readings, and ``labels`` lists their labels, including duplicates. ``laeq_day`` and
    ``laeq_night`` hold the pair. ``n_overflow`` counts the readings and pairs excluded as too large to store.
    """
    rows = parse_rows(sheet_rows, profile).selectExpr(
        "*", "fitting.label AS labels", "fitting.level AS levels"
    )
    slot_level = "int(get(levels, int(array_position(labels, label)) - 1))"
    return rows.select(
        *SHEET_KEY,
        "station_name",
        "d_kst",
        F.expr(
            f"transform(sequence(1, {len(HOUR_LABELS)}), label -> {slot_level}) AS slots"
        ),
        "labels",
        *_day_night_columns(),
        F.expr("size(hours) - size(fitting) + int(pair_fits <=> false)").alias(
            "n_overflow"
        ),
    )


def extract_declared_periods(sheet_rows: DataFrame) -> DataFrame:
    """Extract each sheet's declared year and month, if any, using the first valid match in column-major order."""
    title_rows = sheet_rows.filter(
        F.array_join("cells", "|").contains(cells.PERIOD_MARKER)
    )
    candidates = title_rows.select(
        *SHEET_KEY, "row_idx", F.posexplode("cells").alias("col_idx", "cell")
    ).filter(F.col("cell").rlike(cells.PERIOD_PATTERN))
    year, month = cells.parse_period("cell")
    period_match = F.struct(
        "col_idx", "row_idx", year.alias("period_year"), month.alias("period_month")
    )
    first_matches = (
        candidates.filter(month.between(1, 12))
        .groupBy(*SHEET_KEY)
        .agg(F.min(period_match).alias("first"))
    )
    return first_matches.select(*SHEET_KEY, "first.period_year", "first.period_month")


def sheet_periods(sheet_rows: DataFrame) -> DataFrame:
    """Return every sheet with its declared period, or nulls if it has none."""
    return (
        sheet_rows.select(*SHEET_KEY)
        .distinct()
        .join(extract_declared_periods(sheet_rows), SHEET_KEY, "left")
    )
