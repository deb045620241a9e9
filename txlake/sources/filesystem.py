"""File and folder helpers for any Hadoop-compatible file system that Spark can access."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, so that all executors resolve it to the same location."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def get_file_version(spark: SparkSession, uri: str) -> tuple[str, int, int]:
    """Return the URI, size and modification time of a file from `DataFrame.inputFiles`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    status = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(
        hadoop_path
    )
    return uri, status.getLen(), status.getModificationTime()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)]


def build_glob_path(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return a glob for `pattern` under `folder`, with glob characters in `folder` escaped. None if nothing matches."""
    path = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", folder) + f"/{pattern}"
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return path if hadoop_fs.globStatus(hadoop_path) else None


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.create(hadoop_path, False).close()
