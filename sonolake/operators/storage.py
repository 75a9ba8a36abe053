"""Report the physical row order of a store's files, for auditing compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions import clock
from sonolake.operators.joins import empty_frame, union_all
from sonolake.operators.merges import hint_hash_join

_STORED_ROWS_SCHEMA = (
    "table_name string, period string, row_no bigint, station_id bigint, ts timestamp_ntz, reading_id bigint, "
    "level decimal(6,2), laeq_night decimal(6,2), part_of_day string, n_samples int, created_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)


def _with_storage_position(
    table_name: str, rows: DataFrame, month_col: str, timestamp: Column, level_col: str
) -> DataFrame:
    """Add ``row_no`` using the Parquet reader's row index, so that the window processes only one row per file."""
    metadata_cols = (
        ("_metadata.file_name", "_metadata.row_index")
        if rows.inputFiles()
        else ("'' file_name", "0L row_index")
    )
    with_metadata = rows.selectExpr("*", *metadata_cols).withColumns(
        {
            "table_name": F.lit(table_name),
            "period": F.date_format(month_col, "yyyy-MM"),
            "ts": timestamp,
            "level": F.col(level_col),
        }
    )
    sort_key = F.struct(
        *(
            column
            for column in ("station_id", "ts", "reading_id")
            if column in with_metadata.columns
        )
    )
    file_counts = with_metadata.groupBy("period", "file_name").agg(
        F.count("*").alias("n_rows")
    )
    first_rows = with_metadata.filter("row_index = 0").select(
        "period", "file_name", sort_key.alias("first_row")
    )
    preceding_window = (
        Window.partitionBy("period")
        .orderBy("first_row", "file_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_offsets = file_counts.join(first_rows, ["period", "file_name"]).select(
        "period",
        "file_name",
        F.zeroifnull(F.sum("n_rows").over(preceding_window)).alias("rows_before"),
    )
    with_offsets = with_metadata.join(
        hint_hash_join(file_offsets, len(rows.inputFiles())), ["period", "file_name"]
    )
    return with_offsets.withColumn("row_no", F.expr("rows_before + row_index + 1"))


def number_stored_rows(
    readings: DataFrame, hourly: DataFrame, daily: DataFrame
) -> DataFrame:
    """Union the three compacted tables into a common schema, with a ``row_no`` within each table and month.

    Rows are numbered from 1 in physical order, with files sorted by their first row.
    """
    template = empty_frame(readings.sparkSession, _STORED_ROWS_SCHEMA)
    tables = (
        _with_storage_position(
            "noise_reading",
            readings,
            "src_month",
            clock.utc_wall_clock("ts_utc"),
            "db_level",
        ),
        _with_storage_position(
            "noise_level_h", hourly, "month_kst", F.col("ts_hour_kst"), "laeq"
        ),
        _with_storage_position(
            "noise_level_d",
            daily,
            "month_kst",
            F.col("d_kst").cast("timestamp_ntz"),
            "laeq_day",
        ),
    )
    return union_all(
        template.unionByName(rows, allowMissingColumns=True).select(*template.columns)
        for rows in tables
    )
