"""Access-log events of both common layouts as typed fields, and daily page traffic from them.

A line reads ``host ident user [time] "request" status bytes``, optionally followed by
``"referrer" "agent"`` (Combined Log Format).  Spaces, tabs, CR and LF at its end do not
count.  Events that do not read so in full go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8
from rivulet.functions.timecols import micros_day
from rivulet.operators.logs import MONTHS

FIELDS = ("host", "log_time", "method", "path", "status", "bytes", "referrer", "agent")
#: Every part is possessive, so a long line is read once whether it matches or not.
LINE = (
    r"^([^ ]++) ++[^ ]++ ++[^ ]++ ++"
    rf"\[([0-9]{{2}}/(?:{'|'.join(MONTHS)})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}})\] ++"
    r'"([^ "]++) ([^ "]++)(?: [^"]*+)?+" ++([0-9]{3}) ++([0-9]{1,18}|-)( ++"[^"]*+" ++"[^"]*+")?+\z'
)


def line_fields(line: Column) -> Column:
    """A struct of the fields of a decoded line, NULL if it does not read as one in full."""
    line = F.regexp_replace(line, r"[ \t\r\n]++\z", "")
    # Only the quoted end can hold spaces, so what is left of the line splits at its first seven.
    parts = F.split(F.regexp_replace(line, LINE, "$1 $2 $3 $4 $5 $6$7"), " ", 8)
    quoted = F.split(F.get(parts, 7), '"', -1)
    fields = F.struct(
        F.get(parts, 0).alias("host"),
        F.try_to_timestamp(F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 2)), F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("log_time"),
        F.get(parts, 3).alias("method"),
        F.get(parts, 4).alias("path"),
        F.get(parts, 5).try_cast("int").alias("status"),
        F.get(parts, 6).try_cast("bigint").alias("bytes"),
        F.get(quoted, 1).alias("referrer"),
        F.get(quoted, 3).alias("agent"),
    )
    return F.when(line.rlike(LINE) & fields["log_time"].isNotNull(), fields)


def access_log_fields(events: DataFrame, keep: tuple[str, ...] = ("feed", "received_at")) -> DataFrame:
    """The events that read as an access-log line, repeats kept, with their typed fields."""
    parsed = events.select(*keep, line_fields(decode_utf8("body")).alias("_fields")).where("_fields IS NOT NULL")
    return parsed.select(*keep, *[F.col(f"_fields.{name}").alias(name) for name in FIELDS])


def unread_events(events: DataFrame) -> DataFrame:
    """The other events, as they came, for the quarantine table."""
    return events.select("feed", "received_at", "body").where(line_fields(decode_utf8("body")).isNull())


def page_traffic(events: DataFrame) -> DataFrame:
    """Per UTC day and page: requests, distinct client hosts, bytes sent and errors.

    Events with equal feed and body are deliveries of one request and count once,
    however far apart they came.  They are told apart by 128 bits of hash, which
    stand in for bodies of any length in the shuffle.  The request's own fields follow from
    its body, so the first aggregate holds one row for each request, the second one for each
    (day, page, host): a heavy page or crawler is combined inside every task.
    """
    identity = [F.xxhash64("feed", "body").alias("_a"), F.xxhash64("body", "feed", F.lit(1)).alias("_b")]
    fields = access_log_fields(events.select("*", *identity), keep=("_a", "_b"))
    requests = fields.select(
        "_a", "_b", micros_day("log_time").alias("day"), F.substring_index("path", "?", 1).alias("page"), "host", "status", "bytes"
    ).distinct()
    sums = {"requests": F.lit(1), "bytes_sent": F.coalesce("bytes", F.lit(0)), "errors": F.col("status").between(400, 599).cast("int")}
    by_host = requests.groupBy("day", "page", "host").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    return by_host.groupBy("day", "page").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum("bytes_sent").cast("bigint").alias("bytes_sent"),
        F.sum("errors").cast("bigint").alias("errors"),
    )


def write_page_traffic(report: DataFrame, path: str) -> DataFrame:
    """Write the report as a table partitioned by day, replacing the days it has, and read those days back.

    Rows are dealt by range of (day, page), so a day of many pages is written by several tasks.
    """
    spark = report.sparkSession
    report.repartitionByRange("day", "page").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)
