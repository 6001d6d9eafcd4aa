"""File and directory utilities for any Hadoop-compatible file system."""

import time
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _to_hadoop_path(spark: SparkSession, location: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _resolve_filesystem(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _to_hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_filesystem(spark, location)
    return fs.exists(path)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, including scheme and authority, for non-Hadoop readers and writers."""
    fs, path = _resolve_filesystem(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def size(spark: SparkSession, file_uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, path = _resolve_filesystem(spark, unquote(file_uri))
    return fs.getFileStatus(path).getLen()


def create_directory(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_filesystem(spark, location)
    fs.mkdirs(path)


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a directory. Fail if ``target`` exists, because Hadoop would move the directory inside it."""
    fs, path = _resolve_filesystem(spark, location)
    if fs.exists(_to_hadoop_path(spark, target)) or not fs.rename(
        path, _to_hadoop_path(spark, target)
    ):
        raise OSError(f"Could not rename {location} to {target}")


def set_increasing_mtimes(spark: SparkSession, location: str, after: str) -> None:
    """Set increasing modification times on new part files, later than those of the part files in ``after``."""
    fs, pattern = _resolve_filesystem(spark, f"{location}/part-*")
    previous_mtimes = [
        status.getModificationTime()
        for status in fs.globStatus(_to_hadoop_path(spark, f"{after}/part-*"))
    ]
    start_mtime = max(time.time_ns() // 10**6, max(previous_mtimes, default=0) + 1)
    paths = {
        status.getPath().getName(): status.getPath()
        for status in fs.globStatus(pattern)
    }
    for index, name in enumerate(
        sorted(paths, key=lambda name: (int(name.split("-")[1]), len(name), name))
    ):
        fs.setTimes(paths[name], start_mtime + index, -1)


def numbered(spark: SparkSession, location: str, partition_col: str) -> list[int]:
    """Return the sorted values of the ``<partition_col>=<n>`` subdirectories, or ``[]`` if ``location`` is missing."""
    fs, path = _resolve_filesystem(spark, location)
    if not fs.isDirectory(path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
        f"{partition_col}=*"
    )
    return sorted(
        int(status.getPath().getName().partition("=")[2])
        for status in fs.listStatus(path, glob_filter)
    )


def delete_directory(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created during this run."""
    fs, path = _resolve_filesystem(spark, location)
    fs.delete(path, True)


def delete_on_exit(spark: SparkSession, location: str) -> None:
    """Mark a directory the caller just created for deletion when the application exits."""
    fs, path = _resolve_filesystem(spark, location)
    fs.deleteOnExit(path)
