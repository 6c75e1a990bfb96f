"""Minimal file-system checks through Hadoop's FileSystem, so they work on local disks and cluster stores alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def empty_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Qualified paths and modification times (epoch milliseconds) of the empty files directly under ``path``.

    Spark's readers leave out empty files, and files whose names start with a dot or an underscore.
    """
    fs, p = _fs(spark, path)
    empty = [s for s in fs.listStatus(p) if not s.getLen() and s.isFile()] if fs.exists(p) else []
    return [(str(s.getPath()), s.getModificationTime()) for s in empty if s.getPath().getName()[0] not in "._"]


def has_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> bool:
    """Whether any file under ``path``, at any depth, ends with ``suffix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            return True
    return False


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (``file:/...`` for a local path), as file metadata reports it."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it is there."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
