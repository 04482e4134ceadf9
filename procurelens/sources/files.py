"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file or a non-empty folder, ignoring names that start with `_` or `.`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return any(
        not status.getPath().getName().startswith(("_", ".")) for status in statuses
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the `_SUCCESS` marker of a committed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_commit_time(spark: SparkSession, folder: str) -> int:
    """Return the modification time of a folder's `_SUCCESS` marker, in epoch milliseconds."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    return fs.getFileStatus(marker_path).getModificationTime()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a folder's `_SUCCESS` marker, since some clusters configure Spark to omit it."""
    touch(spark, f"{folder}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Raise `OSError` if the target already exists or the rename fails."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names_descending(
    spark: SparkSession, folder: str, prefix: str = ""
) -> Iterator[str]:
    """Lazily yield the entry names that start with `prefix`, in descending order. A missing folder yields nothing."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/{prefix}*")
    sorted_statuses = fs.globStatus(pattern) or []
    for index in reversed(range(len(sorted_statuses))):
        yield sorted_statuses[index].getPath().getName()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
