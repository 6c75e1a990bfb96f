"""What visitors do on the site, and when its collectors fell silent, from access-log events of both formats.

A visitor is a client host.  One host, page or feed may hold a large share of all events, so no
step orders all rows of one: time is cut into slices, and only a row or two of each slice meet
in a window over the whole host or feed.  That window grows with the time span, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.timecols import micros_day, micros_of
from rivulet.operators.traffic import access_log_fields


def _slice(ts: str, length):
    return F.floor(F.unix_micros(ts) / F.lit(micros_of(length)))


def page_flow(events: DataFrame, gap="30 minutes", slice_length="10 minutes") -> DataFrame:
    """For every page, how often visitors went on to each next page within ``gap``, or ended the visit (NULL).

    Events with equal feed and body are one request, at the earliest time that it was received.
    Requests of a visitor follow each other by log time, then by that time, feed and body.
    Each slice of a visitor gives its own steps, and its last request is paired with the first of the next slice.
    """
    order = ["log_time", "received_at", "feed", "body"]
    fields = access_log_fields(events, keep=("feed", "body", "received_at"))
    requests = fields.groupBy("feed", "body", "host", "log_time", F.substring_index("path", "?", 1).alias("page")).agg(
        F.min("received_at").alias("received_at")
    )
    requests = requests.withColumn("_slice", _slice("log_time", slice_length))
    point = F.struct(*order, "page")

    in_slice = Window.partitionBy("host", "_slice").orderBy(*order)
    inner = requests.select("page", "log_time", F.lead(F.struct("log_time", "page")).over(in_slice).alias("_next")).where("_next IS NOT NULL")
    ends = requests.groupBy("host", "_slice").agg(F.min(point).alias("_first"), F.max(point).alias("_last"))
    across = Window.partitionBy("host").orderBy("_slice")
    outer = ends.select(
        F.col("_last.page").alias("page"),
        F.col("_last.log_time").alias("log_time"),
        F.lead(F.struct("_first.log_time", "_first.page")).over(across).alias("_next"),
    )

    follows = F.unix_micros("_next.log_time") - F.unix_micros("log_time") <= micros_of(gap)
    pairs = inner.unionByName(outer).select("page", F.when(follows, F.col("_next.page")).alias("next_page"))
    steps = pairs.groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("steps"))
    totals = steps.groupBy("page").agg(F.sum("steps").alias("_all"))
    return steps.join(totals, "page").select("page", "next_page", "steps", (F.col("steps") / F.col("_all")).alias("share"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Of the visitors first seen in a week (from Monday, UTC), how many came back in each later week.

    Visitors are reduced to one row for each week that they came in before anything else.
    """
    week = F.trunc(micros_day("log_time"), "week").alias("_week")
    seen = access_log_fields(events, keep=()).select("host", week).distinct()
    seen = seen.withColumn("cohort_week", F.min("_week").over(Window.partitionBy("host")))
    later = (F.date_diff("_week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = seen.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("visitors") / F.col("cohort_size"))


def _events_up_to(events: DataFrame, points: DataFrame, slice_length) -> DataFrame:
    """For each distinct time ``_t`` of ``points``, the events received before it and up to it."""
    times = events.groupBy(F.col("received_at").alias("_t")).agg(F.count(F.lit(1)).alias("_c"))
    marked = times.withColumn("_mark", F.lit(False)).unionByName(points.select("_t", F.lit(0).cast("bigint").alias("_c"), F.lit(True).alias("_mark")))
    marked = marked.groupBy("_t").agg(F.sum("_c").alias("_c"), F.max("_mark").alias("_mark")).withColumn("_slice", _slice("_t", slice_length))
    in_slice = Window.partitionBy("_slice").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_upto", F.sum("_c").over(in_slice)).where("_mark")
    # One row for each slice of time, so a single task can add them up.
    slices = times.groupBy(_slice("_t", slice_length).alias("_slice")).agg(F.sum("_c").alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("_slice", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    upto = F.col("_earlier") + F.col("_upto")
    return marked.join(slices, "_slice").select("_t", (upto - F.col("_c")).alias("_before"), upto.alias("_upto"))


def collector_outages(events: DataFrame, silence="30 minutes", late_after="60 seconds", slice_length="1 minute") -> DataFrame:
    """Stretches longer than ``silence`` in which a feed delivered nothing, and what became of them.

    ``other_events`` counts what other feeds delivered meanwhile; 0 suggests that the reader itself stood still.
    ``recovered`` counts the feed's requests that were logged in the stretch and came more than
    ``late_after`` late.  A feed that has not come back has a NULL ``silent_until``.

    Slices as long as ``silence`` hold no outage inside, so each feed is reduced to the first and last event
    of its slices.  A feed has no events of its own within an outage: all that lie in it are other feeds'.
    """
    ends = events.groupBy("feed", _slice("received_at", silence).alias("_slice")).agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("silent_from")
    ).persist()
    latest = ends.agg(F.max("silent_from")).first()[0]
    ends = ends.withColumn("silent_until", F.lead("_first").over(Window.partitionBy("feed").orderBy("_slice")))
    until = F.coalesce("silent_until", F.lit(latest))
    outages = ends.where(F.unix_micros(until) - F.unix_micros("silent_from") > micros_of(silence)).select(
        "feed", "silent_from", "silent_until", until.alias("_until")
    )

    points = outages.select(F.explode(F.array("silent_from", "_until")).alias("_t")).distinct()
    counts = _events_up_to(events, points, slice_length).persist()
    start = counts.select(F.col("_t").alias("silent_from"), F.col("_upto").alias("_start"))
    end = counts.select(F.col("_t").alias("_until"), "_before", F.col("_upto").alias("_all"))
    last = F.when(F.col("silent_until").isNull(), F.col("_all")).otherwise(F.col("_before"))
    counted = outages.join(start, "silent_from").join(end, "_until").withColumn("other_events", last - F.col("_start"))

    fields = access_log_fields(events, keep=("feed", "body", "received_at"))
    requests = fields.groupBy("feed", "body", "log_time").agg(F.min("received_at").alias("_received"))
    late = requests.where(F.unix_micros("_received") - F.unix_micros("log_time") > micros_of(late_after))
    late = late.groupBy("feed", "log_time").agg(F.count(F.lit(1)).alias("_c")).withColumn("_slice", _slice("log_time", silence))
    over = outages.where("silent_until IS NOT NULL").withColumn(
        "_slice", F.explode(F.sequence(_slice("silent_from", silence), _slice("silent_until", silence)))
    )
    held = late.join(over, ["feed", "_slice"]).where("log_time >= silent_from AND log_time < silent_until")
    recovered = held.groupBy("feed", "silent_from").agg(F.sum("_c").alias("recovered"))
    return counted.join(recovered, ["feed", "silent_from"], "left").select(
        "feed", "silent_from", "silent_until", "other_events", F.coalesce("recovered", F.lit(0)).cast("bigint").alias("recovered")
    )
