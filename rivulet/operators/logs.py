"""Collector events: decode access-log bodies, parse them, and roll requests up.

An event body is one log line in bytes, usually Common Log Format.  It is
decoded as UTF-8 with invalid bytes replaced, then split at every single space
(leading and inner empty tokens kept, trailing ones dropped).  A line is
well-formed when it has at least two tokens and the second-to-last is an
optional sign and ASCII digits within the 32-bit range.  The first token is the
``referer`` (the client host in Common Log Format) and that number the
``responseCode``.  Combined Log Format lines end in quoted fields and fail the rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8, split_keep_inner, status_value
from rivulet.functions.timecols import micros_day, micros_of
from rivulet.operators.summaries import ranked
from rivulet.operators.windows import sliding_counts, tumbling_counts

TOKENS = "_tokens"
STATUS = "_status"

# English month abbreviations as written in access-log timestamps, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def decode_bodies(events: DataFrame, keep=("feed", "received_at")) -> DataFrame:
    """Each event's body as text; nothing is trimmed and an empty body gives ''."""
    return events.select(*keep, decode_utf8("body").alias("line"))


def _tokenised(events: DataFrame) -> DataFrame:
    decoded = events.withColumn("line", decode_utf8("body"))
    tokens = decoded.withColumn(TOKENS, split_keep_inner("line", " "))
    return tokens.withColumn(STATUS, status_value(F.try_element_at(F.col(TOKENS), F.lit(-2))))


def _ok() -> F.Column:
    return (F.size(F.col(TOKENS)) >= 2) & F.col(STATUS).isNotNull()


def access_log_records(events: DataFrame, keep=("feed", "received_at"), with_tokens: bool = False) -> DataFrame:
    """Well-formed events as ``referer, responseCode`` (repeats kept)."""
    t = _tokenised(events).where(_ok())
    cols = [*keep, F.get(F.col(TOKENS), 0).alias("referer"), F.col(STATUS).cast("bigint").alias("responseCode")]
    if with_tokens:
        cols.append(F.col(TOKENS).alias("tokens"))
    return t.select(*cols)


def malformed_events(events: DataFrame, keep=("feed", "received_at")) -> DataFrame:
    """Events that fail the access-log rule, with reason 'one_token' or 'bad_status'."""
    t = _tokenised(events).where(~_ok())
    return t.select(
        *keep,
        "line",
        F.when(F.size(F.col(TOKENS)) < 2, F.lit("one_token")).otherwise(F.lit("bad_status")).alias("reason"),
    )


def archive_lines(events: DataFrame) -> DataFrame:
    """One text line per event for the raw archive: CR and LF removed, with feed and UTC arrival day."""
    return events.select(
        "feed",
        micros_day("received_at").alias("day"),
        F.regexp_replace(decode_utf8("body"), "[\r\n]", "").alias("line"),
    )


def requests_by_referer(records: DataFrame) -> DataFrame:
    """Well-formed requests per referer, whatever the status."""
    return records.groupBy("referer").agg(F.count(F.lit(1)).alias("numRequests"))


def top_referers(records: DataFrame, k: int = 100) -> DataFrame:
    return ranked(requests_by_referer(records), "numRequests", "referer", k, True).select(
        "position", "referer", "numRequests"
    )


def requests_by_response_code(records: DataFrame) -> DataFrame:
    """Requests and distinct referers per (feed, responseCode).

    The distinct count is planned as an aggregate on (feed, code, referer)
    first, so a hot referer or status code is combined inside each task.
    """
    return records.groupBy("feed", "responseCode").agg(
        F.count(F.lit(1)).alias("numRequests"), F.count_distinct("referer").cast("bigint").alias("referers")
    )


def hourly_referer_requests(records: DataFrame, length="1 hour") -> DataFrame:
    return tumbling_counts(records, "received_at", ["referer"], length, count_col="numRequests")


def sliding_referer_requests(records: DataFrame, length="60 seconds", slide="2 seconds") -> DataFrame:
    return sliding_counts(records, "received_at", ["referer"], length, slide, count_col="numRequests")


def event_copies(events: DataFrame) -> DataFrame:
    """Distinct (feed, received_at, body) with the number of copies."""
    return events.groupBy("feed", "received_at", "body").agg(F.count(F.lit(1)).alias("copies"))


def with_log_time(records: DataFrame) -> DataFrame:
    """Add ``log_time``: the instant written in the 4th and 5th tokens ``[dd/Mon/yyyy:HH:MM:SS`` ``+hhmm]``.

    NULL when those tokens do not have that form (the month must be one of the
    English abbreviations, in the case written above) or name no valid instant.
    One pattern check per token, then Spark's own timestamp parser with the
    log's fixed layout, which applies the offset.  Needs the ``tokens`` column
    from :func:`access_log_records`.
    """
    stamp = F.get(F.col("tokens"), 3)
    zone = F.get(F.col("tokens"), 4)
    months = "|".join(MONTHS)
    ok = stamp.rlike(rf"^\[[0-9]{{2}}/({months})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z") & zone.rlike(r"^[+-][0-9]{4}\]\z")
    parsed = F.try_to_timestamp(F.concat(stamp, F.lit(" "), zone), F.lit("'['dd/MMM/yyyy:HH:mm:ss Z']'"))
    return records.withColumn("log_time", F.when(ok, parsed))


def delivery_delay(records_with_time: DataFrame, late_after="60 seconds") -> DataFrame:
    """Per feed: events with a log time, those later than ``late_after``, the largest delay, and the rest."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("log_time")
    limit = F.lit(micros_of(late_after))
    return records_with_time.groupBy("feed").agg(
        F.count("log_time").alias("events"),
        F.count(F.when(delay_us > limit, 1)).alias("late"),
        F.max(delay_us / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        F.count(F.when(F.col("log_time").isNull(), 1)).alias("unparsed"),
    )


def distinct_referers_per_window(records: DataFrame, length="1 hour", approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct referers and requests per epoch-aligned arrival window.

    The exact form plans the distinct as an aggregate on (window, referer)
    first.  The approximate form keeps one HyperLogLog++ sketch per window and
    task, so only fixed-size sketches are shuffled; ``rsd`` 0.01 keeps the
    estimate within a few percent.
    """
    w = records.withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("received_at") - F.pmod(F.unix_micros("received_at"), F.lit(micros_of(length))) + F.lit(micros_of(length)))
    )
    if approximate:
        return w.groupBy("window_end").agg(
            F.approx_count_distinct("referer", rsd).cast("bigint").alias("referers_estimate"),
            F.count(F.lit(1)).alias("requests"),
        )
    return w.groupBy("window_end").agg(
        F.count_distinct("referer").cast("bigint").alias("referers"), F.count(F.lit(1)).alias("requests")
    )


def heavy_hitters(df: DataFrame, group_col: str, item_col: str, share: float, count_col: str, total_col: str) -> DataFrame:
    """Items holding at least ``share`` of their group's rows, with their counts and the group total.

    Counts are exact, which meets any error bound: the aggregate combines
    inside each task before the shuffle, so a hot item costs one partial row
    per task.  The group totals are sums of the same counts, so the rows are read
    once, and they are joined on the group key instead of being gathered by a
    window over the whole group.
    """
    counts = df.groupBy(group_col, item_col).agg(F.count(F.lit(1)).alias(count_col))
    totals = counts.groupBy(group_col).agg(F.sum(count_col).alias(total_col))
    return (
        counts.join(totals, group_col)
        .where(F.col(count_col) >= F.lit(share) * F.col(total_col))
        .select(group_col, item_col, count_col, total_col)
    )


def referer_heavy_hitters(records: DataFrame, share: float = 0.01) -> DataFrame:
    daily = records.withColumn("day", micros_day("received_at"))
    return heavy_hitters(daily, "day", "referer", share, "count_estimate", "day_requests")


def sessions(events: DataFrame, key: str, ts: str, gap="30 minutes", chunk="1 hour") -> DataFrame:
    """Gap-based sessions per ``key``: a new session starts where the gap to the previous ``ts`` exceeds ``gap``.

    A hot key may hold a large share of all rows, so no step orders all of one
    key's rows in one task.  Rows are first reduced to distinct (key, ts) with
    counts and cut into ``chunk``-long slices of time.  Each (key, slice) is split
    into fragments at its gaps, and only the fragments go through a per-key
    window.  A slice holds at most ``chunk / gap + 1`` fragments, so that window is
    bounded by the time span, not by the number of rows.  Events with equal times
    share a session.
    """
    gap_us, chunk_us = F.lit(micros_of(gap)), F.lit(micros_of(chunk))
    points = events.select(key, F.unix_micros(ts).alias("_t")).groupBy(key, "_t").agg(F.count(F.lit(1)).alias("_c"))
    points = points.withColumn("_slice", F.floor(F.col("_t") / chunk_us).cast("bigint"))

    in_slice = Window.partitionBy(key, "_slice").orderBy("_t")
    points = points.withColumn("_after_gap", F.when(F.col("_t") - F.lag("_t").over(in_slice) > gap_us, 1).otherwise(0))
    points = points.withColumn("_part", F.sum("_after_gap").over(in_slice))
    fragments = points.groupBy(key, "_slice", "_part").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.sum("_c").alias("_c")
    )

    across = Window.partitionBy(key).orderBy("_start")
    joined = F.col("_start") - F.lag("_end").over(across) <= gap_us
    fragments = fragments.withColumn("_opens", F.when(F.coalesce(joined, F.lit(False)), None).otherwise(F.col("_start")))
    fragments = fragments.withColumn("_session", F.max("_opens").over(across))
    return (
        fragments.groupBy(key, "_session")
        .agg(F.max("_end").alias("_end"), F.sum("_c").cast("bigint").alias("requests"))
        .select(
            key,
            F.timestamp_micros("_session").alias("session_start"),
            F.timestamp_micros("_end").alias("session_end"),
            "requests",
        )
    )


def referer_error_share(records: DataFrame) -> DataFrame:
    """Per UTC day of arrival and referer: requests and the shares with status 400-499 and 500-599.

    Spots failing clients and crawlers.  One partial-then-final aggregate on
    (day, referer), so a hot referer costs one partial row per task.
    """
    daily = records.withColumn("day", micros_day("received_at"))
    code = F.col("responseCode")
    return daily.groupBy("day", "referer").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(code.between(400, 499).cast("double")).alias("client_error_share"),
        F.avg(code.between(500, 599).cast("double")).alias("server_error_share"),
    )


def fail_on_malformed(events: DataFrame) -> DataFrame:
    """The same events, raising an error when one fails the access-log rule (a filter, so it is never pruned)."""
    tokens = split_keep_inner(decode_utf8("body"), " ")
    ok = (F.size(tokens) >= 2) & status_value(F.try_element_at(tokens, F.lit(-2))).isNotNull()
    return events.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("malformed access-log line: "), decode_utf8("body")))))
