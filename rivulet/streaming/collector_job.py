"""Collector stream jobs: request summaries per 45-second arrival batch, the raw events table, and the text archive.

The summary job works like the file-stream team job: each micro-batch keeps
its raw events (partitioned by UTC day and micro-batch id),
quarantines malformed events, and recounts every arrival batch it touched
from the raw table, writing over that batch's partition of the
``http-summary`` store.  A batch's partition is therefore complete however
events are cut into micro-batches, and a replay rewrites the same content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import logs as ops
from rivulet.sources import fs
from rivulet.sources.feeds import collector_streams
from rivulet.sources.store import read_request_store, write_store
from rivulet.streaming import recount
from rivulet.streaming.keyed import KeyedTable
from rivulet.streaming.progress import refuse_fresh_checkpoint
from rivulet.streaming.team_job import start_query

RAW_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.BinaryType(), True),
        T.StructField("key_ms", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("ingest_batch", T.LongType(), True),
    ]
)


class RequestSummaryJob:
    """Union the collector feeds and keep ``<outdir>/http-summary``: requests per referer per arrival batch."""

    def __init__(self, spark: SparkSession, feeds: dict[str, str], outdir: str, checkpoint: str | None = None, *,
                 interval="45 seconds", max_files: int | None = None, preview_rows: int = 50,
                 on_error: str = "quarantine", echo: Callable[[str], None] | None = print):
        base = outdir.rstrip("/")
        self.spark, self.feeds, self.interval, self.max_files = spark, feeds, interval, max_files
        self.store = f"{base}/http-summary"
        self.raw_dir = f"{base}/raw-events"
        self.quarantine_dir = f"{base}/quarantine"
        self.checkpoint = checkpoint or f"{base}/checkpoint"
        self.preview_rows, self.echo = preview_rows, echo
        if on_error not in ("quarantine", "fail"):
            raise ValueError("on_error is 'quarantine' or 'fail'")
        self.on_error = on_error

    def process_batch(self, events: DataFrame, batch_id: int) -> None:
        if self.on_error == "fail":
            events = ops.fail_on_malformed(events)
        tagged = recount.tag(events, "received_at", self.interval, batch_id).persist()
        try:
            recount.keep_raw(tagged, self.raw_dir)
            ops.malformed_events(tagged, keep=("feed", "received_at", "key", "ingest_batch")).write.mode(
                "overwrite"
            ).option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch").parquet(self.quarantine_dir)
            stored, batches = recount.touched_rows(tagged, self.raw_dir, RAW_SCHEMA)
            summary = (
                ops.access_log_records(stored, keep=("key",))
                .groupBy("key", "referer")
                .agg(F.count(F.lit(1)).alias("numRequests"))
                .select("referer", "numRequests", "key")
                .persist()
            )
            write_store(summary, self.store, partitions=recount.writers(tagged.sparkSession, batches))
            if self.echo and self.preview_rows:
                self.echo(f"micro-batch {batch_id}:")
                largest = Window.partitionBy("key").orderBy(F.desc("numRequests"), "referer")
                shown = summary.withColumn("nth", F.row_number().over(largest)).where(F.col("nth") <= self.preview_rows)
                for r in shown.orderBy("key", "nth").toLocalIterator():
                    self.echo(f"{r['key']}\t{r['referer']}\t{r['numRequests']}")
            summary.unpersist()
        finally:
            tagged.unpersist()

    def start(self, trigger: str | None = "45 seconds", handler=None) -> StreamingQuery:
        refuse_fresh_checkpoint(self.spark, self.checkpoint, self.store)
        stream = collector_streams(self.spark, self.feeds, self.max_files)
        return start_query(stream, handler or self.process_batch, self.checkpoint, trigger)

    def read_store(self) -> DataFrame:
        return read_request_store(self.spark, self.store).select("key", "referer", "numRequests")


def ingest_events(spark: SparkSession, feeds: dict[str, str], table: str, checkpoint: str, *,
                  max_files: int | None = None, trigger: str | None = "available_now") -> StreamingQuery:
    """Append the events of the listed feeds to the raw events table ``table``, exactly once, repeats kept.

    The file sink's own commit log makes a replayed micro-batch invisible
    until committed and never appended twice.
    """
    refuse_fresh_checkpoint(spark, checkpoint, table)
    stream = collector_streams(spark, feeds, max_files)
    writer = stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger in (None, "available_now") else writer.trigger(processingTime=trigger)
    return writer.start()


def read_events_table(spark: SparkSession, table: str) -> DataFrame:
    schema = "feed string, received_at timestamp, body binary"
    if not fs.exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def archive_events(spark: SparkSession, feeds: dict[str, str], archive: str, checkpoint: str, *,
                   max_files: int | None = None, trigger: str | None = "available_now") -> StreamingQuery:
    """Write every decoded event as one text line under ``feed=<endpoint>/day=<UTC date>/``, exactly once.

    CR and LF are removed from each body so an event is exactly one line.
    """
    refuse_fresh_checkpoint(spark, checkpoint, archive)
    lines = ops.archive_lines(collector_streams(spark, feeds, max_files)).select(F.col("line").alias("value"), "feed", "day")
    writer = (
        lines.writeStream.format("text").partitionBy("feed", "day").option("path", archive).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger in (None, "available_now") else writer.trigger(processingTime=trigger)
    return writer.start()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    if not fs.exists(spark, archive):
        return spark.createDataFrame([], "feed string, day date, line string")
    df = spark.read.option("lineSep", "\n").text(archive)
    return df.select(F.col("feed").cast("string").alias("feed"), F.col("day").cast("date").alias("day"), F.col("value").alias("line"))


def main(argv: list[str] | None = None) -> None:
    """``python -m rivulet.streaming.collector_job <landing-root> <outdir> host:port [host:port ...]``."""
    import argparse

    from rivulet.session import build_session
    from rivulet.sources.feeds import endpoint_folder

    p = argparse.ArgumentParser(description="Count requests per referer per 45-second arrival batch over collector feeds.")
    p.add_argument("landing_root")
    p.add_argument("outdir")
    p.add_argument("endpoints", nargs="+")
    p.add_argument("--available-now", action="store_true")
    a = p.parse_args(argv)
    spark = build_session("request-summaries")
    feeds = {e: endpoint_folder(a.landing_root, e) for e in a.endpoints}
    q = RequestSummaryJob(spark, feeds, a.outdir).start("available_now" if a.available_now else "45 seconds")
    q.awaitTermination()


if __name__ == "__main__":
    main()


class RunningRequests:
    """All-time well-formed requests per referer over the collector feeds, updated after each micro-batch.

    Spark's stateful streaming aggregation in update mode keeps the per-referer
    counts in the checkpoint and emits only the referers whose counts changed.  The
    sink adds these to a keyed table, where a referer's last count wins, so a
    micro-batch costs what it changes.
    """

    def __init__(self, spark: SparkSession, feeds: dict[str, str], table: str, checkpoint: str, *, max_files: int | None = None):
        self.spark, self.feeds, self.checkpoint, self.max_files = spark, feeds, checkpoint, max_files
        self.table = KeyedTable(spark, table, "referer string, numRequests bigint, batch bigint", ["referer"], ["batch"])

    def sink(self, changed: DataFrame, batch_id: int) -> None:
        self.table.write(changed.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

    def start(self, trigger: str | None = "available_now") -> StreamingQuery:
        refuse_fresh_checkpoint(self.spark, self.checkpoint, self.table.path)
        records = ops.access_log_records(collector_streams(self.spark, self.feeds, self.max_files), keep=())
        counts = records.groupBy("referer").agg(F.count(F.lit(1)).alias("numRequests"))
        writer = counts.writeStream.outputMode("update").foreachBatch(self.sink).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if trigger in (None, "available_now") else writer.trigger(processingTime=trigger)
        return writer.start()

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")
