"""Batch and streaming readers for the publishers' drop folder, sharing the same file listing logic.

Spark's file sources ignore names starting with ``_`` or ``.``, skip empty files and treat brackets as glob patterns.
Tasks therefore list and read the folder directly. Only files selected for ingestion are opened.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake import filesystem
from sonolake.scratch import ScratchDir
from sonolake.session import configure
from sonolake.shipping import register_module_by_value
from sonolake.sources.workbooks import is_workbook
from sonolake.task_folder import TaskFolder, resolve_task_folder

register_module_by_value(__name__)

# Close to Spark's size limit for a single value. Larger files are reported as unreadable.
MAX_FILE_BYTES = 2_000_000_000

_LISTING_SCHEMA = "path string, modified_at timestamp, n_bytes bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "micros": pa.int64(), "n_bytes": pa.int64()}
)
_ENTRY_SCHEMA = "path string, micros bigint, n_bytes bigint"


def _expand_folders(
    folder: TaskFolder, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace each folder entry (null size) with its contents."""
    arrow_fs, root = folder.open()
    for batch in batches:
        yield batch.filter(batch["n_bytes"].is_valid()).cast(_ENTRY_ARROW_SCHEMA)
        for path in batch.filter(batch["n_bytes"].is_null())["path"].to_pylist():
            entries = arrow_fs.get_file_info(
                fs.FileSelector(f"{root}/{path}".rstrip("/"), recursive=recursive)
            )
            selected_entries = (
                entry for entry in entries if entry.is_file or not recursive
            )
            rows = (
                (entry.path[len(root) + 1 :], (entry.mtime_ns or 0) // 1000, entry.size)
                for entry in selected_entries
            )
            for chunk in itertools.batched(rows, 10_000):
                yield pa.record_batch(
                    list(zip(*chunk, strict=True)), schema=_ENTRY_ARROW_SCHEMA
                )


def _list_files(spark: SparkSession, folder: TaskFolder) -> DataFrame:
    """Recursively list a folder's files, distributed across cores. Subfolders are listed in parallel."""
    root_entry = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "0L AS micros", "bigint(NULL) AS n_bytes"
    )
    top_level_entries = root_entry.mapInArrow(
        partial(_expand_folders, folder, False), _ENTRY_SCHEMA
    )
    files = _repartition_listing(top_level_entries).mapInArrow(
        partial(_expand_folders, folder, True), _ENTRY_SCHEMA
    )
    return files.select(
        "path", F.timestamp_micros("micros").alias("modified_at"), "n_bytes"
    )


def _repartition_listing(listing: DataFrame) -> DataFrame:
    """Repartition by path with an explicit count. Each row represents a whole file, so row size understates the work."""
    spark = listing.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return listing.repartition(n_partitions, "path")


def _read(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the selected files, leaving content null if a file is missing or permission is denied.

    Other errors may be transient, so they fail the task to trigger a retry.
    """
    arrow_fs, root = folder.open()
    for file in (batch[i : i + 1] for batch in batches for i in range(batch.num_rows)):
        content = None
        if file["is_wanted"][0].as_py():
            with suppress(FileNotFoundError, PermissionError):
                with arrow_fs.open_input_file(
                    f"{root}/{file['path'][0].as_py()}"
                ) as stream:
                    content = stream.read()
        yield file.drop_columns("is_wanted").append_column(
            "content", pa.array([content], pa.binary())
        )


def _with_content(listing: DataFrame, folder: TaskFolder, max_bytes: int) -> DataFrame:
    flagged_files = listing.withColumn(
        "is_wanted", is_workbook() & (F.col("n_bytes") <= max_bytes)
    )
    return flagged_files.mapInArrow(
        partial(_read, folder), f"{_LISTING_SCHEMA}, content binary"
    )


def read_folder_files(
    spark: SparkSession, folder: str, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Recursively list a folder's current files, loading content only for workbooks of at most ``max_bytes``."""
    task_folder = resolve_task_folder(configure(spark), folder)
    return _with_content(
        _repartition_listing(ScratchDir(spark).keep(_list_files(spark, task_folder))),
        task_folder,
        max_bytes,
    )


def write_manifests(
    spark: SparkSession, folder: str, manifest_dir: str, files_per_batch: int = 10_000
) -> None:
    """Write manifests for files not yet listed in one, oldest first, with one manifest per batch.

    A file whose size or modification time has changed counts as new, so files listed mid-copy are reprocessed.
    """
    filesystem.make_directory(configure(spark), manifest_dir)
    known_files = spark.read.schema(_LISTING_SCHEMA).parquet(manifest_dir)
    with ScratchDir(spark) as scratch:
        new_files = scratch.keep(
            _list_files(spark, resolve_task_folder(spark, folder)).join(
                known_files, known_files.columns, "anti"
            )
        )
        if not new_files.isEmpty():
            new_files.orderBy("modified_at", "path").write.option(
                "maxRecordsPerFile", files_per_batch
            ).parquet(manifest_dir, "append")


def stream_manifest_files(
    spark: SparkSession, folder: str, manifest_dir: str, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Stream the files listed by ``write_manifests``, in the same format as ``read_folder_files``."""
    reader = (
        configure(spark)
        .readStream.schema(_LISTING_SCHEMA)
        .options(maxFilesPerTrigger=1, maxFileAge="36500d")
    )
    return _with_content(
        _repartition_listing(reader.parquet(manifest_dir)),
        resolve_task_folder(spark, folder),
        max_bytes,
    )
