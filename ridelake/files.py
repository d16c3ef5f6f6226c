"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing
from datetime import date

from pyspark.sql import SparkSession

EMPTY_PARTITION_MARKER = "_EMPTIED"


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(path.getName() for path in paths)


def list_partition_dates(
    spark: SparkSession, path: str, column: str = "dt"
) -> list[date]:
    """Return the ``column=yyyy-MM-dd`` partition dates in ascending order, skipping truncated partitions."""
    fs, marker_glob = _get_fs_and_path(
        spark, f"{path}/{column}=*/{EMPTY_PARTITION_MARKER}"
    )
    marked = (
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or ()
    )
    truncated = {
        name
        for name in marked
        if all(child[0] in "_." for child in list_dir(spark, f"{path}/{name}"))
    }
    names = (name for name in list_dir(spark, path) if name not in truncated)
    matches = (re.fullmatch(rf"{column}=(\d{{4}}-\d\d-\d\d)", name) for name in names)
    return [date.fromisoformat(match[1]) for match in matches if match]
