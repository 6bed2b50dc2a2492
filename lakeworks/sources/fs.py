"""Small file-system helpers over Hadoop's FileSystem API, for housekeeping on the driver.

These touch only folder metadata (existence, listing, sizes, deleting folders a job made itself);
data always moves through Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def content_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """(file count, total bytes) under a folder, recursively."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0, 0
    summary = fs.getContentSummary(p)
    return int(summary.getFileCount()), int(summary.getLength())


def delete_tree(spark: SparkSession, path: str) -> bool:
    """Delete a folder recursively. Callers pass only folders their own job created."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))
