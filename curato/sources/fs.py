"""File-system listing through Hadoop, so paths on any cluster file system work."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted."""
    fs, hpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path``, sorted; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


def count_files(spark: SparkSession, path: str) -> int:
    """Files directly in ``path`` that Spark reads: neither empty nor hidden (``_`` or ``.`` first)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return 0
    return sum(1 for s in fs.listStatus(hpath) if s.isFile() and s.getLen() and str(s.getPath().getName())[0] not in "._")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a caller's input)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (all files, recursively)."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())
