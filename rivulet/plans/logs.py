"""Collector-event queries: decoding, parsing, quarantine and request roll-ups over ``log_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import logs as ops
from rivulet.plans.sqlparts import duckdb_utf8
from rivulet.sources.tables import read_table


def log_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_events")


def records(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return ops.access_log_records(log_events(spark, folder), **kw)


def log_body_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every event body decoded as UTF-8 with invalid bytes replaced."""
    return ops.decode_bodies(log_events(spark, folder))


def access_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed events as (referer, responseCode)."""
    return records(spark, folder)


def log_malformed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose body does not parse, with the reason, for the quarantine table."""
    return ops.malformed_events(log_events(spark, folder))


def raw_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded event as one line of text with its feed and UTC arrival day."""
    return ops.archive_lines(log_events(spark, folder))


def requests_by_referer(spark: SparkSession, folder: str) -> DataFrame:
    """All-time well-formed requests per referer."""
    return ops.requests_by_referer(records(spark, folder, keep=()))


def top_referers(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 referers with the most well-formed requests."""
    return ops.top_referers(records(spark, folder, keep=()), 100)


def requests_by_response_code(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct referers per feed and response code."""
    return ops.requests_by_response_code(records(spark, folder, keep=("feed",)))


def hourly_referer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour tumbling request counts per referer by arrival time."""
    return ops.hourly_referer_requests(records(spark, folder, keep=("received_at",)))


def sliding_referer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """60-second windows every 2 seconds of request counts per referer by arrival time."""
    return ops.sliding_referer_requests(records(spark, folder, keep=("received_at",)))


def request_batch_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per 45-second arrival batch and referer, the well-formed requests: the rows the collector job stores."""
    from pyspark.sql import functions as F

    from rivulet.functions.timecols import batch_key

    recs = records(spark, folder, keep=("received_at",)).withColumn("key", batch_key("received_at", "45 seconds"))
    return recs.groupBy("key", "referer").agg(F.count(F.lit(1)).alias("numRequests"))


def log_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (feed, received_at, body) with the number of copies."""
    return ops.event_copies(log_events(spark, folder))


def log_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed, how late events reach the reader compared with their log time."""
    return ops.delivery_delay(ops.with_log_time(records(spark, folder, keep=("feed", "received_at"), with_tokens=True)))


def distinct_referers_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct referers and requests per one-hour arrival window."""
    return ops.distinct_referers_per_window(records(spark, folder, keep=("received_at",)))


def approx_distinct_referers_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct referers (HyperLogLog++) and exact requests per one-hour arrival window."""
    return ops.distinct_referers_per_window(records(spark, folder, keep=("received_at",)), approximate=True)


def referer_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Referers with at least 1% of a UTC day's well-formed requests."""
    return ops.referer_heavy_hitters(records(spark, folder, keep=("received_at",)))


def referer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per referer, sessions of requests separated by more than 30 minutes of log time."""
    timed = ops.with_log_time(records(spark, folder, keep=(), with_tokens=True)).where("log_time IS NOT NULL")
    return ops.sessions(timed, "referer", "log_time", gap="30 minutes")


# Access-log parsing in SQL.
_RECORDS_CTE = f"""
dec AS (
  SELECT *, {duckdb_utf8('body')} AS line
  FROM log_events),
tok AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM dec),
rec AS (
  SELECT *, tokens[1] AS referer, TRY_CAST(tokens[len(tokens) - 1] AS INTEGER) AS code
  FROM tok
  WHERE len(tokens) >= 2 AND regexp_full_match(tokens[len(tokens) - 1], '[+-]?[0-9]+')
    AND TRY_CAST(tokens[len(tokens) - 1] AS INTEGER) IS NOT NULL)
"""

REQUESTS_BY_REFERER_SQL = f"""
WITH {_RECORDS_CTE}
SELECT referer, count(*) AS numRequests FROM rec GROUP BY referer
"""

REFERER_RUNNING_TOTALS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT referer, count(*) AS totalRequests FROM rec GROUP BY referer
"""

TOP_REFERERS_SQL = f"""
WITH {_RECORDS_CTE},
c AS (SELECT referer, count(*) AS numRequests FROM rec GROUP BY referer)
SELECT CAST(row_number() OVER (ORDER BY numRequests DESC, referer) AS INTEGER) AS position, referer, numRequests
FROM c ORDER BY numRequests DESC, referer LIMIT 100
"""

REQUESTS_BY_RESPONSE_CODE_SQL = f"""
WITH {_RECORDS_CTE}
SELECT feed, CAST(code AS BIGINT) AS responseCode, count(*) AS numRequests, count(DISTINCT referer) AS referers
FROM rec GROUP BY 1, 2
"""

HOURLY_REFERER_REQUESTS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       referer, count(*) AS numRequests
FROM rec GROUP BY 1, 2
"""

SLIDING_REFERER_REQUESTS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT make_timestamp(epoch_us(received_at) // 2000000 * 2000000 + 2000000 * k) AS window_end,
       referer, count(*) AS numRequests
FROM rec, range(1, 31) r(k) GROUP BY 1, 2
"""

REQUEST_BATCH_SUMMARIES_SQL = f"""
WITH {_RECORDS_CTE}
SELECT CAST(epoch_us(received_at) // 45000000 * 45000 + 45000 AS VARCHAR) || ' ms' AS key, referer,
       count(*) AS numRequests
FROM rec GROUP BY 1, 2
"""

DISTINCT_REFERERS_HOURLY_SQL = f"""
WITH {_RECORDS_CTE}
SELECT make_timestamp(epoch_us(received_at) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       count(DISTINCT referer) AS referers, count(*) AS requests
FROM rec GROUP BY 1
"""

LOG_EVENT_DEDUP_SQL = """
SELECT feed, received_at, body, count(*) AS copies FROM log_events GROUP BY 1, 2, 3
"""

LOG_BODY_TEXT_SQL = f"""
SELECT feed, received_at, {duckdb_utf8('body')} AS line FROM log_events
"""

ACCESS_LOG_RECORDS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT feed, received_at, referer, CAST(code AS BIGINT) AS responseCode FROM rec
"""

LOG_MALFORMED_EVENTS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT feed, received_at, line, CASE WHEN len(tokens) < 2 THEN 'one_token' ELSE 'bad_status' END AS reason
FROM tok
WHERE NOT (len(tokens) >= 2 AND coalesce(regexp_full_match(tokens[len(tokens) - 1], '[+-]?[0-9]+'), false)
           AND TRY_CAST(tokens[len(tokens) - 1] AS INTEGER) IS NOT NULL)
"""

LOG_EVENT_INGEST_SQL = """
SELECT feed, received_at, body FROM log_events
"""

RAW_LOG_ARCHIVE_SQL = f"""
SELECT feed, CAST(make_timestamp(epoch_us(received_at) // 86400000000 * 86400000000) AS DATE) AS day,
       replace(replace({duckdb_utf8('body')}, chr(13), ''), chr(10), '') AS line
FROM log_events
"""


def request_error_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the server-error model on the training split and score every well-formed request."""
    from rivulet.operators import error_model

    feats = error_model.request_features(records(spark, folder, keep=("feed", "received_at"), with_tokens=True)).cache()
    return error_model.score(error_model.fit(feats), feats)

# The log time in SQL: English month abbreviations as written, then the offset applied by the parser.
_LOG_TIME_CTE = f"""
{_RECORDS_CTE},
lt AS (
  SELECT *, CASE WHEN regexp_full_match(tokens[4], '\\[[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  AND regexp_full_match(tokens[5], '[+-][0-9]{{4}}\\]')
             THEN try_strptime(tokens[4] || ' ' || tokens[5], '[%d/%b/%Y:%H:%M:%S %z]') END AS log_time
  FROM rec)
"""

LOG_DELIVERY_DELAY_SQL = f"""
WITH {_LOG_TIME_CTE}
SELECT feed, count(log_time) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(log_time) > 60000000) AS late,
       max((epoch_us(received_at) - epoch_us(log_time)) / 1e6) AS max_delay_seconds,
       count(*) FILTER (WHERE log_time IS NULL) AS unparsed
FROM lt GROUP BY feed
"""

REFERER_SESSIONS_SQL = f"""
WITH {_LOG_TIME_CTE},
p AS (SELECT referer, log_time, count(*) AS n FROM lt WHERE log_time IS NOT NULL GROUP BY 1, 2),
g AS (
  SELECT *, CASE WHEN epoch_us(log_time) - epoch_us(lag(log_time) OVER (PARTITION BY referer ORDER BY log_time)) <= 1800000000
                 THEN 0 ELSE 1 END AS starts
  FROM p),
c AS (SELECT *, sum(starts) OVER (PARTITION BY referer ORDER BY log_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT referer, min(log_time) AS session_start, max(log_time) AS session_end, CAST(sum(n) AS BIGINT) AS requests
FROM c GROUP BY referer, sid
"""

REFERER_HEAVY_HITTERS_SQL = f"""
WITH {_RECORDS_CTE},
d AS (SELECT CAST(make_timestamp(epoch_us(received_at) // 86400000000 * 86400000000) AS DATE) AS day, referer FROM rec),
c AS (SELECT day, referer, count(*) AS count_estimate FROM d GROUP BY 1, 2),
n AS (SELECT day, count(*) AS day_requests FROM d GROUP BY 1)
SELECT day, referer, count_estimate, day_requests FROM c JOIN n USING (day) WHERE count_estimate >= 0.01 * day_requests
"""


def referer_error_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and referer: well-formed requests and their client- and server-error shares."""
    return ops.referer_error_share(records(spark, folder, keep=("received_at",)))


REFERER_ERROR_SHARE_SQL = f"""
WITH {_RECORDS_CTE}
SELECT CAST(make_timestamp(epoch_us(received_at) // 86400000000 * 86400000000) AS DATE) AS day, referer,
       count(*) AS requests,
       avg(CASE WHEN code BETWEEN 400 AND 499 THEN 1.0 ELSE 0.0 END) AS client_error_share,
       avg(CASE WHEN code BETWEEN 500 AND 599 THEN 1.0 ELSE 0.0 END) AS server_error_share
FROM rec GROUP BY 1, 2
"""
