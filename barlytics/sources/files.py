"""Read-only helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    matches = file_system.globStatus(path)
    jvm = spark._jvm
    if not matches:
        return []
    # Fetch the paths from the JVM as one string, since every Py4J call is a round trip.
    paths = spark.sparkContext._gateway.new_array(jvm.Object, len(matches))
    hadoop_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    jvm.System.arraycopy(hadoop_paths, 0, paths, 0, len(matches))
    joined = getattr(jvm, "org.apache.commons.lang3.StringUtils").joinWith("\0", paths)
    return sorted(joined.split("\0"))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a directory or a glob pattern."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isFile(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of the files under ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def count(spark: SparkSession, location: str) -> int:
    """Return the number of files under ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getFileCount()


def last_modified(spark: SparkSession, location: str) -> int:
    """Return the latest file modification time under ``location``, in epoch milliseconds."""
    file_system, path = _get_fs_and_path(spark, location)
    listing = file_system.listFiles(path, True)
    latest_mtime = 0
    while listing.hasNext():
        latest_mtime = max(latest_mtime, listing.next().getModificationTime())
    return latest_mtime


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its file system scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects. PySpark has no public API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
