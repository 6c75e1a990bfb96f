"""Live feeds: collector event folders, a text line feed, and a message broker.

Spark has no collector-agent receiver, so each collector endpoint lands its
events as Parquet files of ``received_at TIMESTAMP, body BINARY`` in its own
folder, and the job reads one stream per endpoint and unions them.  The text
line feed (``socket``) and the broker (``kafka``) are Spark's own formats; both
are normalised to the same columns as their file stand-ins, which carry the
same schema and are what the jobs are tested on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources import fs, landing

EVENT_SCHEMA = T.StructType(
    [T.StructField("received_at", T.TimestampType(), True), T.StructField("body", T.BinaryType(), True)]
)

LINE_FEED_SCHEMA = T.StructType(
    [T.StructField("received_at", T.TimestampType(), True), T.StructField("value", T.StringType(), True)]
)

BROKER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def endpoint_folder(root: str, endpoint: str) -> str:
    """Landing folder of a collector endpoint ``host:port`` under ``root`` (the colon is not path-safe)."""
    return f"{root.rstrip('/')}/{endpoint.replace(':', '_')}"


def collector_stream(spark: SparkSession, endpoint: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Events landed by one collector endpoint, as ``feed, received_at, body``; none if it has landed nothing yet."""
    fs.ensure_folder(spark, folder)
    reader = spark.readStream.schema(EVENT_SCHEMA).option("maxFileAge", landing.ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder).select(F.lit(endpoint).alias("feed"), "received_at", "body")


def collector_streams(spark: SparkSession, feeds: dict[str, str], max_files: int | None = None) -> DataFrame:
    """One stream per endpoint, unioned; repeats are kept as delivered."""
    if not feeds:
        raise ValueError("at least one collector endpoint is needed")
    streams = [collector_stream(spark, e, f, max_files) for e, f in sorted(feeds.items())]
    return reduce(DataFrame.unionByName, streams)


def line_feed(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited UTF-8 text read from ``host:port``, stamped with the time it was read.

    Spark's socket source keeps no replayable offsets, so it suits previews;
    for restartable counts land the same lines as files (:func:`line_files`).
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
    return raw.select(F.current_timestamp().alias("received_at"), F.col("value"))


def line_files(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """The text feed landed as Parquet files of ``received_at, value``."""
    reader = spark.readStream.schema(LINE_FEED_SCHEMA).option("maxFileAge", landing.ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def broker_stream(
    spark: SparkSession,
    brokers: str,
    topics: str,
    group: str | None = None,
    readers: int | None = None,
    max_offsets: int | None = None,
    starting: str = "earliest",
) -> DataFrame:
    """Records of the comma-separated ``topics`` from a Kafka-compatible broker, in the broker record schema.

    ``readers`` asks for at least that many read tasks; ``max_offsets`` bounds
    each micro-batch.  Read positions live in the query's checkpoint, so a
    restart resumes where the last committed batch ended.  Records that the
    broker deleted before they were read raise an error.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
    )
    if group:
        reader = reader.option("groupIdPrefix", group)
    if readers:
        reader = reader.option("minPartitions", int(readers))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets))
    return reader.load().select(*[f.name for f in BROKER_RECORD_SCHEMA.fields])


def broker_files(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Broker records landed as Parquet files in the broker record schema."""
    reader = spark.readStream.schema(BROKER_RECORD_SCHEMA).option("maxFileAge", landing.ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)
