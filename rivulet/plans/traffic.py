"""Access-log tables and the daily traffic report over ``log_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import traffic as ops
from rivulet.operators import visits
from rivulet.plans.sqlparts import duckdb_utf8
from rivulet.session import work_dir
from rivulet.sources.tables import read_table


def access_log_fields(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Collector events of both log formats as typed fields.

    Events that do not parse are written to the table ``quarantine``, by default one in a fresh work folder.
    """
    events = read_table(spark, folder, "log_events")
    ops.unread_events(events).write.mode("overwrite").parquet(quarantine or f"{work_dir(spark, 'access-log')}/quarantine")
    return ops.access_log_fields(events)


def page_traffic_daily(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The daily traffic report, written to ``table`` (by default in a fresh work folder) by day and read back."""
    report = ops.page_traffic(read_table(spark, folder, "log_events"))
    return ops.write_page_traffic(report, table or f"{work_dir(spark, 'page-traffic')}/report")


def visitor_page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """For every page, which pages visitors request next and how often the visit ends there."""
    return visits.page_flow(read_table(spark, folder, "log_events"))


def visitor_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Of the visitors first seen in a week, how many come back in each later week."""
    return visits.weekly_retention(read_table(spark, folder, "log_events"))


def collector_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of over 30 minutes without an event of a feed, other feeds' events meanwhile, and requests delivered afterwards."""
    return visits.collector_outages(read_table(spark, folder, "log_events"))


_FIELDS_CTE = f"""
d AS (SELECT feed, received_at, body, rtrim({duckdb_utf8('body')}, ' ' || chr(9) || chr(10) || chr(13)) AS line FROM log_events),
r AS (
  SELECT *, regexp_extract(line,
    '^([^ ]+) +[^ ]+ +[^ ]+ +\\[([0-9]{{2}}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}})\\] +'
    || '"([^ "]+) ([^ "]+)(?: [^"]*)?" +([0-9]{{3}}) +([0-9]{{1,18}}|-)( +"([^"]*)" +"([^"]*)")?\\z',
    ['host', 't', 'method', 'path', 'status', 'bytes', 'tail', 'referrer', 'agent']) AS f
  FROM d),
fields AS (
  SELECT feed, received_at, body, f.host AS host, CAST(try_strptime(f.t, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS log_time,
         f.method AS method, f.path AS path, CAST(f.status AS INTEGER) AS status, TRY_CAST(f.bytes AS BIGINT) AS bytes,
         CASE WHEN f.tail <> '' THEN f.referrer END AS referrer, CASE WHEN f.tail <> '' THEN f.agent END AS agent
  FROM r WHERE f.host <> '' AND try_strptime(f.t, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL)
"""

ACCESS_LOG_FIELDS_SQL = f"""
WITH {_FIELDS_CTE}
SELECT feed, received_at, host, log_time, method, path, status, bytes, referrer, agent FROM fields
"""

PAGE_TRAFFIC_DAILY_SQL = f"""
WITH {_FIELDS_CTE},
q AS (SELECT DISTINCT ON (feed, body) * FROM fields)
SELECT CAST(log_time AS DATE) AS day, split_part(path, '?', 1) AS page, count(*) AS requests, count(DISTINCT host) AS hosts,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_sent, count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors
FROM q GROUP BY 1, 2
"""

VISITOR_PAGE_FLOW_SQL = f"""
WITH {_FIELDS_CTE},
q AS (SELECT DISTINCT ON (feed, body) *, split_part(path, '?', 1) AS page FROM fields ORDER BY feed, body, received_at),
n AS (
  SELECT page, log_time, lead(page) OVER w AS following, lead(log_time) OVER w AS next_time
  FROM q WINDOW w AS (PARTITION BY host ORDER BY log_time, received_at, feed, body)),
s AS (SELECT page, CASE WHEN next_time - log_time <= INTERVAL 30 MINUTES THEN following END AS next_page, count(*) AS steps FROM n GROUP BY 1, 2)
SELECT page, next_page, steps, steps / sum(steps) OVER (PARTITION BY page) AS share FROM s
"""

VISITOR_RETENTION_WEEKLY_SQL = f"""
WITH {_FIELDS_CTE},
v AS (SELECT DISTINCT host, CAST(date_trunc('week', log_time) AS DATE) AS week FROM fields),
c AS (SELECT *, min(week) OVER (PARTITION BY host) AS cohort_week FROM v),
sizes AS (SELECT cohort_week, count(DISTINCT host) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS visitors, cohort_size, count(*) / cohort_size AS share
FROM c JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

COLLECTOR_OUTAGES_SQL = f"""
WITH {_FIELDS_CTE},
t AS (SELECT feed, received_at AS silent_from, lead(received_at) OVER (PARTITION BY feed ORDER BY received_at) AS silent_until FROM log_events),
o AS (
  SELECT * FROM t
  WHERE coalesce(silent_until, (SELECT max(received_at) FROM log_events)) - silent_from > INTERVAL 30 MINUTES),
q AS (SELECT feed, body, any_value(log_time) AS log_time, min(received_at) AS received FROM fields GROUP BY 1, 2)
SELECT feed, silent_from, silent_until,
       (SELECT count(*) FROM log_events e WHERE e.feed <> o.feed AND e.received_at > o.silent_from
          AND (o.silent_until IS NULL OR e.received_at < o.silent_until)) AS other_events,
       (SELECT count(*) FROM q WHERE q.feed = o.feed AND q.log_time >= o.silent_from AND q.log_time < o.silent_until
          AND q.received - q.log_time > INTERVAL 60 SECONDS) AS recovered
FROM o
"""
