"""Path utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> set[str]:
    """Return the names of a directory's immediate children, or an empty set if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in filesystem.listStatus(hadoop_path)}


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, source_path = resolve_hadoop_path(spark, source)
    if not filesystem.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}.")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)
