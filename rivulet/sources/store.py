"""The key-partitioned Parquet summary store.

A store is a directory of ``key=<batch>/`` partitions, each holding Parquet
files of per-batch counts.  It is always read with a declared schema: the key
comes from the partition path and stays text (a key like ``17`` is not turned
into a number), and an empty store reads as an empty table instead of failing
schema inference.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources import fs

TEAM_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("teamId", T.StringType(), True),
        T.StructField("numRows", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
    ]
)

REQUEST_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("referer", T.StringType(), True),
        T.StructField("numRequests", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
    ]
)


class StoreSchemaError(ValueError):
    """The store's files lack a column of the declared schema."""


def _local(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    return None if "://" in path else path


def _first_data_file(spark: SparkSession, path: str) -> str | None:
    """Some Parquet file under ``path``, or None when the store holds none; stops at the first one found."""
    local = _local(path)
    if local is not None:
        if not os.path.isdir(local):
            raise FileNotFoundError(path)
        for root, dirs, files in os.walk(local):
            dirs[:] = [d for d in dirs if not d.startswith((".", "_"))]
            for f in files:
                if f.endswith(".parquet") and not f.startswith((".", "_")):
                    return os.path.join(root, f)
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        p = files.next().getPath()
        if p.getName().endswith(".parquet"):
            return p.toString()
    return None


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks per core; by default Spark starts a task for every folder, up to 10,000."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def _folder_value(column: str) -> Column:
    """The value of ``column`` that a file's folder names.

    Spark's own partition columns take time that grows with the square of the number of folders.
    A filter on this value still leaves out whole files before they are opened.
    """
    value = F.substring_index(F.substring_index("_metadata.file_path", f"/{column}=", -1), "/", 1)
    for _ in range(2):  # the file's path is encoded as a URI, and before that the value as a folder name
        value = F.coalesce(F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))), value)
    return F.when(value != "__HIVE_DEFAULT_PARTITION__", value)


def read_store(spark: SparkSession, path: str, schema: T.StructType, partition_column: str = "key") -> DataFrame:
    """Read a partitioned store with ``schema``, rejecting files that lack a declared column.

    A Parquet scan with a user schema fills a missing column with NULL.  One file's
    footer is checked before the scan, which catches a store of another kind at
    once.  For the other files the scan itself raises an error at the first NULL in
    a declared column: stored counts and their groups are never NULL.
    """
    sample = _first_data_file(spark, path)
    if sample is None:
        return spark.createDataFrame([], schema)
    in_path = {partition_column} if f"/{partition_column}=" in sample else set()
    file_columns = set(spark.read.parquet(sample).columns) | in_path
    missing = [f.name for f in schema.fields if f.name not in file_columns]
    if missing:
        raise StoreSchemaError(f"store {path} lacks declared column(s): {', '.join(missing)}")
    columns = [f.name for f in schema.fields if f.name != partition_column]
    with few_listing_tasks(spark):
        if in_path:
            files = spark.read.schema(T.StructType([schema[c] for c in columns])).option("recursiveFileLookup", True).parquet(path)
            stored = files.withColumn(partition_column, _folder_value(partition_column)).select(*schema.names)
        else:
            stored = spark.read.schema(schema).parquet(path)
    whole = F.lit(True)
    for name in columns:
        whole = whole & F.col(name).isNotNull()
    message = f"a file of store {path} lacks a declared column or value: {', '.join(columns)}"
    return stored.where(F.when(whole, F.lit(True)).otherwise(F.raise_error(F.lit(message))))


def read_team_store(spark: SparkSession, path: str) -> DataFrame:
    """Team summary store: ``teamId STRING, numRows BIGINT, key STRING``."""
    return read_store(spark, path, TEAM_SUMMARY_SCHEMA)


def read_request_store(spark: SparkSession, path: str) -> DataFrame:
    """Request summary store: ``referer STRING, numRequests BIGINT, key STRING``."""
    return read_store(spark, path, REQUEST_SUMMARY_SCHEMA)


#: Start of the name of a file that is still being written; readers skip such names.
PARTIAL = ".partial-"
#: Partition values that stand in a folder name as they are.
PLAIN_VALUE = re.compile(r"[0-9A-Za-z _.-]+")


def _partition_files(path: str, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that writes rows sorted by ``column`` as one file per partition folder of the local store ``path``.

    A file is renamed within its folder when it is complete, over the one of an earlier write: tasks that
    moved files in from a shared folder would wait for each other.  Rows are passed on unwritten if their
    value needs escaping or their folder holds anything else.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, pa.RecordBatch]]:
        for batch in batches:
            encoded, start = pc.run_end_encode(batch[column]), 0
            for value, end in zip(encoded.values.to_pylist(), encoded.run_ends.to_pylist()):
                yield value, batch.slice(start, end - start)
                start = end

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, partial = f"part-{task.partitionId():05d}-0.parquet", f"{PARTIAL}{task.taskAttemptId()}"
        for value, rows in groupby(runs(batches), itemgetter(0)):
            folder = f"{path}/{column}={value}"
            found = [f for f in os.listdir(folder) if not f.startswith(PARTIAL)] if os.path.isdir(folder) else []
            if not PLAIN_VALUE.fullmatch(value or "") or found[1:] or any(f[0] in "._" for f in found):
                yield from (batch for _, batch in rows)
                continue
            os.makedirs(folder, exist_ok=True)
            out = None
            for _, batch in rows:
                batch = batch.drop_columns([column])
                out = out or pq.ParquetWriter(f"{folder}/{partial}", batch.schema)
                out.write_batch(batch)
            out.close()
            os.replace(f"{folder}/{partial}", f"{folder}/{found[0] if found else name}")

    return write


def write_store(df: DataFrame, path: str, partition_column: str = "key", partitions: int | None = None) -> None:
    """Write a summary table as a partitioned store, replacing only the partitions present in ``df``.

    Rows are first gathered by partition value, so each partition folder gets
    one file per write instead of one per task; a summary partition holds one
    batch's groups, which bounds that file.  The folders are spread over
    ``partitions`` writing tasks (for instance the number of batches written, if that is small), by default one
    per core.  Their number is fixed, as adaptive execution would merge small inputs into one
    task that writes every folder alone.

    On a local disk Hadoop may start two processes for each file that it creates, to set its
    permissions, which takes far longer than writing a batch.  There the tasks write the files
    themselves and leave to Spark's writer only partitions that it has to escape or clear.
    """
    rows = df.repartition(partitions or df.sparkSession.sparkContext.defaultParallelism, partition_column)
    target = fs.qualified(df.sparkSession, path)
    if target.startswith("file:"):
        local = "/" + target[len("file:"):].lstrip("/")
        rows = rows.sortWithinPartitions(partition_column).mapInArrow(_partition_files(local, partition_column), df.schema)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_column).parquet(path)
