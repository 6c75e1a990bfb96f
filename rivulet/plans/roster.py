"""Roster queries: parsed records, quarantined lines, per-season counts, per-batch summaries, duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import roster as ops
from rivulet.sources.tables import read_table
from rivulet.streaming.keyed import newest

# The roster split as SQL: every comma, trailing empty fields dropped, '' giving one empty field.
_FIELDS_CTE = """
f AS (
  SELECT *,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS fields
  FROM roster_lines)
"""


def roster_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster_lines")


def roster_records(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed roster lines as string records (id, yearId, teamId, rank)."""
    return ops.parse_roster(roster_lines(spark, folder))


ROSTER_RECORDS_SQL = f"""
WITH {_FIELDS_CTE}
SELECT source_file, line_no, fields[1] AS id, fields[2] AS yearId, fields[3] AS teamId, fields[4] AS "rank"
FROM f WHERE len(fields) >= 4
"""


def roster_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with fewer than four fields, with field count and reason, for the quarantine table."""
    return ops.malformed_roster(roster_lines(spark, folder))


ROSTER_MALFORMED_LINES_SQL = f"""
WITH {_FIELDS_CTE}
SELECT source_file, line_no, line, CAST(len(fields) AS INTEGER) AS field_count,
       CASE WHEN line = '' THEN 'empty' ELSE 'too_few_fields' END AS reason
FROM f WHERE len(fields) < 4
"""


def team_rows_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines per raw season and team."""
    return ops.rows_by_year(roster_lines(spark, folder))


TEAM_ROWS_BY_YEAR_SQL = f"""
WITH {_FIELDS_CTE}
SELECT fields[2] AS yearId, fields[3] AS teamId, count(*) AS numRows
FROM f WHERE len(fields) >= 4 GROUP BY 1, 2
"""


def team_batch_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per 4-second arrival batch and team, the well-formed lines: the rows the file-stream job stores."""
    return ops.team_batch_summaries(roster_lines(spark, folder))


TEAM_BATCH_SUMMARIES_SQL = f"""
WITH {_FIELDS_CTE}
SELECT CAST(epoch_us(arrived_at) // 4000000 * 4000 + 4000 AS VARCHAR) || ' ms' AS key,
       fields[3] AS teamId, count(*) AS numRows
FROM f WHERE len(fields) >= 4 GROUP BY 1, 2
"""


def team_batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 summary rows of each non-empty arrival batch, as the console preview prints them."""
    return ops.batch_preview(team_batch_summaries(spark, folder), 20)


def team_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time well-formed lines per team over every landed file."""
    from pyspark.sql import functions as F

    return ops.team_counts(ops.parse_roster(roster_lines(spark, folder), keep=())).select(
        "teamId", F.col("numRows").alias("totalRows")
    )


TEAM_RUNNING_TOTALS_SQL = f"""
WITH {_FIELDS_CTE}
SELECT fields[3] AS teamId, count(*) AS totalRows FROM f WHERE len(fields) >= 4 GROUP BY 1
"""


def roster_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose content equals that of an earlier file, with the earliest such file."""
    return ops.duplicate_files(roster_lines(spark, folder))


ROSTER_DUPLICATE_FILES_SQL = """
WITH files AS (
  SELECT source_file, min(arrived_at) AS arrived_at, string_agg(line, chr(10) ORDER BY line_no) AS content,
         count(*) AS lines
  FROM roster_lines GROUP BY source_file),
firsts AS (
  SELECT *, first_value(source_file) OVER (PARTITION BY content, lines ORDER BY arrived_at, source_file) AS original_file
  FROM files)
SELECT source_file, original_file, arrived_at, lines FROM firsts WHERE source_file <> original_file
"""


# Files in arrival order (ties by name), cut into consecutive batches of one file.
TEAM_BACKLOG_BATCHES_SQL = f"""
WITH {_FIELDS_CTE},
files AS (
  SELECT source_file, CAST(row_number() OVER (ORDER BY min(arrived_at), source_file) - 1 AS BIGINT) AS batch
  FROM roster_lines GROUP BY source_file)
SELECT batch, fields[3] AS teamId, count(*) AS numRows
FROM f JOIN files USING (source_file) WHERE len(fields) >= 4 GROUP BY 1, 2
"""

TEAM_TOTALS_UPSERT_SQL = f"""
WITH {_FIELDS_CTE},
lines AS (
  SELECT fields[3] AS teamId, 1 AS numRows,
         CAST(epoch_us(arrived_at) // 4000000 * 4000 + 4000 AS BIGINT) AS ms
  FROM f WHERE len(fields) >= 4),
both_sides AS (
  SELECT teamId, numRows, CASE WHEN regexp_full_match(key, '[0-9]+ ms') THEN CAST(split_part(key, ' ', 1) AS BIGINT) END AS ms
  FROM team_summaries
  UNION ALL
  SELECT teamId, numRows, ms FROM lines)
SELECT teamId, CAST(sum(numRows) AS BIGINT) AS totalRows, CAST(max(ms) AS VARCHAR) || ' ms' AS last_key
FROM both_sides GROUP BY teamId
"""


def roster_current_records(spark: SparkSession, folder: str) -> DataFrame:
    """The newest record per player and season: the table that the current-roster stream keeps."""
    records = newest(ops.numbered_records(roster_lines(spark, folder)), ["id", "yearId"], ops.NEWEST_LAST)
    return records.drop("source_file")


ROSTER_CURRENT_RECORDS_SQL = f"""
WITH {_FIELDS_CTE},
n AS (SELECT *, CAST(regexp_extract(source_file, 'roster-([0-9]+)[^/]*$', 1) AS BIGINT) AS file_number FROM f WHERE len(fields) >= 4)
SELECT DISTINCT ON (fields[1], fields[2]) fields[1] AS id, fields[2] AS yearId, fields[3] AS teamId, fields[4] AS rank, file_number, line_no
FROM n ORDER BY fields[1], fields[2], file_number DESC, line_no DESC, source_file DESC
"""


def team_batch_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, how late it came for the 4-second batch that it was due in: what a watermark has to allow for."""
    return ops.file_lateness(roster_lines(spark, folder))


TEAM_BATCH_LATENESS_SQL = """
WITH files AS (
  SELECT source_file, min(arrived_at) AS arrived_at, CAST(regexp_extract(source_file, 'roster-([0-9]+)[^/]*$', 1) AS BIGINT) AS n
  FROM roster_lines GROUP BY 1),
d AS (
  SELECT *, min(arrived_at) OVER (PARTITION BY n // 10000000 ORDER BY n RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS first FROM files),
e AS (SELECT *, make_timestamp(epoch_us(first) // 4000000 * 4000000 + 4000000) AS due_batch_end FROM d)
SELECT source_file, arrived_at, due_batch_end,
       greatest(coalesce((epoch_us(arrived_at) - epoch_us(due_batch_end)) / 1e6, 0), 0) AS lateness_seconds
FROM e
"""
