"""Pre-load validation of incoming sheets: expected row counts and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.functions import cells
from sonolake.functions.clock import HOUR_LABELS
from sonolake.functions.columns import evaluate_once
from sonolake.operators import sheets
from sonolake.operators.joins import join_aggregate
from sonolake.operators.sheets import DEFAULT_PROFILE, SHEET_KEY, SheetProfile


def count_errors_by_file(day_rows: DataFrame) -> DataFrame:
    """Count the overflowing levels and duplicate keys in each file that has a day row."""
    label_counts = f"transform(sequence(1, {len(HOUR_LABELS)}), label -> size(labels) - size(array_remove(labels, label)))"
    n_duplicates = " + ".join(
        [
            "int(count(laeq_day) > 1)",
            *(f"int(sum(uses[{label - 1}]) > 1)" for label in HOUR_LABELS),
        ]
    )
    errors_by_date = (
        day_rows.withColumn("uses", evaluate_once(F.expr(label_counts)))
        .groupBy("path", "station_name", "d_kst")
        .agg(
            F.sum("n_overflow").alias("n_overflow"),
            F.expr(n_duplicates).alias("n_repeated"),
        )
    )
    return errors_by_date.groupBy("path").agg(
        F.sum("n_overflow").alias("n_overflow"),
        F.sum("n_repeated").alias("n_repeated_keys"),
    )


def determine_file_statuses(paths: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Determine the load status of each of the distinct ``paths``, given its day rows from ``parse_sheets``.

    Loading a file is all-or-nothing. Its status is the first match among ``overflow`` (a level is too
    large to store), ``repeated_key`` (duplicate station and time), ``empty`` and ``ok``.
    """
    status = (
        F.when(F.col("n_overflow") > 0, "overflow")
        .when(F.col("n_repeated_keys") > 0, "repeated_key")
        .when(F.col("n_overflow").isNull(), "empty")
        .otherwise("ok")
    )
    error_cols = ["n_overflow", "n_repeated_keys"]
    with_errors = paths.join(count_errors_by_file(day_rows), "path", "left")
    return with_errors.select(
        *paths.columns, status.alias("status"), *error_cols
    ).fillna(0, error_cols)


def validate_files(sheet_rows: DataFrame) -> DataFrame:
    """Run ``determine_file_statuses`` on every file that has a sheet row."""
    return determine_file_statuses(
        sheet_rows.select("path").distinct(), sheets.parse_sheets(sheet_rows)
    )


def sheet_counts(sheet_rows: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Count the input rows, parsed hourly readings and parsed day-night pairs of each sheet."""
    input_counts = sheet_rows.selectExpr(
        *SHEET_KEY,
        "int(row_idx IS NOT NULL) AS n_rows",
        "0 AS n_hourly",
        "0 AS n_daily",
    )
    parsed_counts = day_rows.selectExpr(
        *SHEET_KEY, "0", "size(labels)", "int(laeq_day IS NOT NULL)"
    )
    return (
        input_counts.union(parsed_counts)
        .groupBy(*SHEET_KEY)
        .agg(*(F.sum(name).alias(name) for name in input_counts.columns[2:]))
    )


def with_file_counts(counts: DataFrame) -> DataFrame:
    """Add per-file totals to each row of ``sheet_counts`` and flag files that a load would skip as empty."""
    file_totals = counts.groupBy("path").agg(
        F.sum("n_hourly").alias("file_hourly"), F.sum("n_daily").alias("file_daily")
    )
    return join_aggregate(counts, file_totals, "path").withColumn(
        "file_skipped", F.expr("file_hourly + file_daily = 0")
    )


def find_rejected_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return the non-blank cells that parsing drops from sheets with hour columns, with a rejection reason.

    A row without a valid date is reported once, by its date cell, as ``bad_date``. In other rows each hour
    cell may be rejected as ``not_a_number`` or ``overflow``.
    """
    body_rows = sheets.extract_body_rows(sheet_rows).filter(
        F.array_max("hour_labels").isNotNull()
    )
    has_bad_date = F.col("d_kst").isNull()
    candidates = body_rows.select(
        "*", F.posexplode("cells").alias("col_idx", "cell")
    ).filter(
        F.when(has_bad_date, F.col("col_idx") == F.col("date_idx")).otherwise(
            F.get("hour_labels", "col_idx").isNotNull()
        )
    )
    abs_level = F.abs(cells.round_to_hundredths("level"))
    reason = (
        F.when(has_bad_date, "bad_date")
        .when(abs_level.isNull(), "not_a_number")
        .when(abs_level > sheets.MAX_READING, "overflow")
    )
    classified = candidates.withColumn(
        "level", evaluate_once(cells.parse_level("cell"))
    ).withColumn("reason", reason)
    rejected = classified.filter(
        F.when(F.col("reason").isNotNull(), cells.is_filled("cell"))
    )
    return rejected.select(*SHEET_KEY, "row_idx", "col_idx", "cell", "reason")


def find_misfiled_dates(sheet_rows: DataFrame) -> DataFrame:
    """Find rows dated outside their sheet's declared month."""
    with_period = join_aggregate(
        sheets.extract_dated_rows(sheet_rows),
        sheets.extract_declared_periods(sheet_rows),
        SHEET_KEY,
    )
    return with_period.filter(
        "year(d_kst) != period_year OR month(d_kst) != period_month"
    ).select(*SHEET_KEY, "row_idx", "d_kst", "period_year", "period_month")


def compare_profiles(
    sheet_rows: DataFrame,
    candidate: SheetProfile,
    current: SheetProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Summarize what ``candidate`` would parse from each sheet, and the rows gained and lost relative to ``current``.

    A cell's level does not depend on the profile, so a reading is unchanged if both profiles give its row the
    same date and its column the same label. The comparison can therefore be done per row instead of per cell.
    """

    def parse_with_profile(profile: SheetProfile, alias: str) -> DataFrame:
        rows = sheets.parse_rows(sheet_rows, profile)
        pair = F.when(F.col("pair_fits"), F.struct("day", "night")).alias("pair")
        return rows.select(
            *SHEET_KEY, "row_idx", F.struct("d_kst", "fitting", pair).alias(alias)
        )

    def build_count_sql(alias: str) -> str:
        return (
            f"coalesce(array_size({alias}.fitting), 0) + int({alias}.pair IS NOT NULL)"
        )

    joined = parse_with_profile(candidate, "new").join(
        parse_with_profile(current, "old"), [*SHEET_KEY, "row_idx"], "full"
    )
    n_shared = "size(array_intersect(new.fitting, old.fitting)) + coalesce(int(new.pair = old.pair), 0)"
    totals = (
        joined.withColumn(
            "n_shared", F.expr(f"if(new.d_kst = old.d_kst, {n_shared}, 0)")
        )
        .groupBy(*SHEET_KEY)
        .agg(
            F.expr("sum(array_size(new.fitting)) AS n_hourly"),
            F.expr("count(new.pair) AS n_daily"),
            F.expr(
                "sum(aggregate(new.fitting.level, 0L, (total, level) -> total + bigint(level))) AS sum_db_level"
            ),
            F.expr(f"sum({build_count_sql('new')} - n_shared) AS n_gained"),
            F.expr(f"sum({build_count_sql('old')} - n_shared) AS n_lost"),
        )
    )
    layouts = sheets.detect_layouts(sheet_rows, candidate).select(
        *SHEET_KEY, "header_idx", "date_idx"
    )
    all_sheets = (
        sheet_rows.select(*SHEET_KEY)
        .distinct()
        .join(layouts, SHEET_KEY, "left")
        .join(totals, SHEET_KEY, "left")
    )
    zero_filled = all_sheets.fillna(0, totals.columns[2:])
    return zero_filled.withColumn(
        "sum_db_level", F.expr("cast(sum_db_level * 0.01 AS decimal(20,2))")
    )
