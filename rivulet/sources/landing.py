"""Landing directories: files that arrive in a watched folder, read as a stream.

Each landed file is read whole and cut into lines at LF only, so a CR or a
byte-order mark stays inside its line, and every line keeps its file and its
1-based line number.  A file's arrival time is its modification time as the
file system reports it (to the millisecond on most stores).  Files already in
the folder at start are read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources import fs

#: Spark skips files much older than the newest by default; a moved or copied file keeps its old time and must count.
ANY_AGE = "36500d"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def named_files(files: DataFrame, root: str | None = None) -> DataFrame:
    """Whole-file rows (``value``, ``_metadata``) as ``source_file, arrived_at, value``.

    ``source_file`` is the path relative to ``root`` when the path lies under it.
    """
    path = F.col("_metadata.file_path")
    if root:
        prefix = root.rstrip("/") + "/"
        path = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
    return files.select(path.alias("source_file"), F.col("_metadata.file_modification_time").alias("arrived_at"), "value")


def file_lines(files: DataFrame, *keep: str) -> DataFrame:
    """Cut named files into ``source_file, line_no, arrived_at, line``, followed by the ``keep`` columns.

    Every line of a landed file ends with LF; an empty file has no lines.
    """
    content = F.col("value")
    body = F.regexp_replace(content, "\n\\z", "")
    lines = F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select("source_file", "arrived_at", *keep, F.posexplode(lines).alias("_pos", "line")).select(
        "source_file", (F.col("_pos") + 1).cast("int").alias("line_no"), "arrived_at", "line", *keep
    )


def landed_files(
    spark: SparkSession,
    directory: str,
    root: str | None = None,
    max_files: int | None = None,
    pattern: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream of the files landing in ``directory`` as ``source_file, arrived_at, value``, oldest first.

    ``max_files`` bounds the files per micro-batch, so a backlog drains in
    batches of at most that many files; ``max_bytes`` bounds the bytes instead
    (a batch always takes at least one file).  The two cannot be combined.
    ``pattern`` filters file names (a glob).
    ``source_file`` is given relative to ``root`` when set, else as the full path.
    """
    if max_files and max_bytes:
        raise ValueError("bound a micro-batch by files or by bytes, not both")
    reader = spark.readStream.format("text").option("wholetext", True).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(directory).select("value", "_metadata")
    return named_files(files, fs.qualified(spark, root) if root else None)


def landed_lines(spark: SparkSession, directory: str, root: str | None = None, **bounds) -> DataFrame:
    """Stream of the lines of files landing in ``directory``; ``bounds`` as in :func:`landed_files`."""
    return file_lines(landed_files(spark, directory, root, **bounds))
