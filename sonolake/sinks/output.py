"""Output folders that can be overwritten without affecting unrelated data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonolake import filesystem
from sonolake.scratch import ScratchDir


def prepare_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Create the ownership marker for the named output and return its path under ``folder``.

    A marker file next to the subfolder identifies it as this library's output. An existing subfolder without
    a marker raises ``FileExistsError`` so that unrelated data is not overwritten.
    """
    folder = filesystem.qualify_path(spark, folder)
    path = f"{folder}/{name}"
    marker = f"{folder}/.{name}.sonolake"
    if filesystem.exists(spark, path) and not filesystem.exists(spark, marker):
        raise FileExistsError(
            f"{path} exists and is no earlier output; choose another output folder."
        )
    filesystem.touch(spark, marker)
    return path


def write_output(
    rows: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    split_by: str | None = None,
) -> DataFrame:
    """Write rows to the named output and read them back.

    Any existing output is overwritten, but only after the new rows have been materialized.
    """
    spark = rows.sparkSession
    path = prepare_output_path(spark, folder, name)
    with ScratchDir(spark) as scratch:
        output_df = scratch.keep(rows) if filesystem.exists(spark, path) else rows
        output_df.write.option("partitionOverwriteMode", "static").save(
            path, file_format, "overwrite", split_by
        )
    return spark.read.load(path, file_format, rows.schema)
