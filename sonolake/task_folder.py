"""Direct file system access from Python tasks, for files that Spark's readers and writers cannot handle."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

from sonolake.filesystem import resolve_hadoop_path
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

# Maps Hadoop S3A config keys (without the ``fs.s3a.`` prefix) to Arrow ``S3FileSystem`` arguments.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class TaskFolder:
    """A folder location and the file system settings that a task needs to access it."""

    scheme: str
    authority: str
    path: str
    settings: dict[str, str] = field(repr=False)

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the folder's path within it."""
        if self.scheme in ("s3", "s3a") and self.settings:
            return fs.S3FileSystem(**self.settings), self.authority + self.path
        if self.scheme == "hdfs":
            return (
                fs.HadoopFileSystem(
                    f"hdfs://{self.authority}", 0, extra_conf=self.settings
                ),
                self.path,
            )
        filesystem, root = fs.FileSystem.from_uri(
            f"{self.scheme.replace('s3a', 's3')}://{self.authority}/"
        )
        return filesystem, root.rstrip("/") + self.path


def get_filesystem_settings(
    spark: SparkSession, scheme: str, authority: str
) -> dict[str, str]:
    """Read a file system's credentials, endpoints and name services from the session's Hadoop configuration."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if scheme == "hdfs":
        return dict(hadoop_conf.getValByRegex(r"^dfs\."))
    if scheme in ("s3", "s3a"):
        prefixes = ("fs.s3a.", f"fs.s3a.bucket.{authority}.")
        settings = (
            (name, hadoop_conf.get(prefix + key))
            for prefix in prefixes
            for key, name in _S3_SETTINGS.items()
        )
        return {name: value for name, value in settings if value}
    return {}


def resolve_task_folder(spark: SparkSession, folder: str) -> TaskFolder:
    """Build a ``TaskFolder`` for an existing folder, resolving relative paths and mount tables through Hadoop."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    resolved_uri = filesystem.resolvePath(hadoop_path).toString()
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", resolved_uri, re.DOTALL
    ).groups("")
    return TaskFolder(
        scheme,
        authority,
        path.rstrip("/"),
        get_filesystem_settings(spark, scheme, authority),
    )
