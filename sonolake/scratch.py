"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sonolake.filesystem import resolve_hadoop_path
from sonolake.session import is_local


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sonolake-"))
    return context.getCheckpointDir()


class ScratchDir:
    """A unique temporary directory for one operation, created under ``parent`` (default: the checkpoint directory).

    As a context manager, it is deleted on exit. Otherwise it persists until the application ends, so
    lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self._path = f"{(parent or get_checkpoint_dir(spark)).rstrip('/')}/sonolake-{uuid.uuid4().hex}"
        self._numbers = itertools.count()
        self._filesystem, self._own_folder = resolve_hadoop_path(spark, self._path)
        self._filesystem.mkdirs(self._own_folder)
        self._filesystem.deleteOnExit(self._own_folder)

    def new_path(self, prefix: str) -> str:
        """Return a new unique path inside the directory."""
        return f"{self._path}/{prefix}-{next(self._numbers)}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back.

        This truncates its lineage, decouples it from tables that are about to change and gives Spark
        accurate size statistics for deciding whether to broadcast it in a join.
        """
        path = self.new_path("rows")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info) -> None:
        self._filesystem.cancelDeleteOnExit(self._own_folder)
        self._filesystem.delete(self._own_folder, True)
