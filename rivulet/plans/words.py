"""Word queries over the text feed (``socket_lines``) and topic messages (``topic_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import words as ops
from rivulet.plans.sqlparts import duckdb_utf8
from rivulet.sources.tables import read_table


def socket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "socket_lines")


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def socket_batch_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second arrival batch of the text feed."""
    return ops.batch_word_counts(socket_lines(spark, folder))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All-time word counts of the text feed."""
    return ops.word_counts(ops.words(socket_lines(spark, folder)))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words of the text feed."""
    return ops.top_words(ops.words(socket_lines(spark, folder)), 100)


def topic_message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of all subscribed topics decoded to text, key dropped."""
    return ops.message_values(topic_messages(spark, folder))


def topic_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record once."""
    return ops.distinct_records(topic_messages(spark, folder))


def topic_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time word counts per topic, each record counted once."""
    return ops.topic_word_totals(topic_messages(spark, folder))


def topic_sliding_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over 60-second windows every 2 seconds of record time, all topics."""
    return ops.sliding_word_counts(topic_messages(spark, folder))


def tumbling_topic_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per topic in one-minute windows of record time."""
    return ops.tumbling_topic_word_counts(topic_messages(spark, folder))


def distinct_words_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct words and total words per one-hour window of record time."""
    return ops.distinct_words_per_window(topic_messages(spark, folder))


def approx_distinct_words_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct words (HyperLogLog++) and exact words per one-hour window."""
    return ops.distinct_words_per_window(topic_messages(spark, folder), approximate=True)


def word_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Words making up at least 0.5% of their topic's words."""
    return ops.word_heavy_hitters(topic_messages(spark, folder))


def message_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, how far record timestamps fall behind earlier records of their partition."""
    return ops.lateness_profile(topic_messages(spark, folder))


def trending_topic_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of record time, the ten words that rose most against the 24 hours before."""
    return ops.trending_words(topic_messages(spark, folder))


# Word splitting in SQL: every single space, trailing empty words dropped.
_SOCKET_WORDS_CTE = """
w AS (
  SELECT received_at, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                                  ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM socket_lines)
"""

WORD_COUNTS_SQL = f"""
WITH {_SOCKET_WORDS_CTE}
SELECT word, count(*) AS n FROM w GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH {_SOCKET_WORDS_CTE}, c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position, word, n
FROM c ORDER BY n DESC, word LIMIT 100
"""

SOCKET_BATCH_WORD_COUNTS_SQL = f"""
WITH {_SOCKET_WORDS_CTE}
SELECT make_timestamp(epoch_us(received_at) // 5000000 * 5000000 + 5000000) AS batch_end, word,
       CAST(count(*) AS INTEGER) AS n
FROM w GROUP BY 1, 2
"""

# Topic values decoded and split into words in SQL.
_TOPIC_WORDS_CTE = f"""
d AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE {duckdb_utf8('value')} END AS line
  FROM topic_messages),
w AS (
  SELECT topic, "partition", "offset", "timestamp",
         unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM d WHERE line IS NOT NULL)
"""

TOPIC_SLIDING_WORD_COUNTS_SQL = f"""
WITH {_TOPIC_WORDS_CTE}
SELECT make_timestamp(epoch_us("timestamp") // 2000000 * 2000000 + 2000000 * k) AS window_end, word, count(*) AS n
FROM w, range(1, 31) r(k) GROUP BY 1, 2
"""

TUMBLING_TOPIC_WORD_COUNTS_SQL = f"""
WITH {_TOPIC_WORDS_CTE}
SELECT topic, make_timestamp(epoch_us("timestamp") // 60000000 * 60000000 + 60000000) AS window_end, word, count(*) AS n
FROM w GROUP BY 1, 2, 3
"""

DISTINCT_WORDS_PER_WINDOW_SQL = f"""
WITH {_TOPIC_WORDS_CTE}
SELECT make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000 + 3600000000) AS window_end,
       count(DISTINCT word) AS distinct_words, count(*) AS words
FROM w GROUP BY 1
"""

TOPIC_WORD_TOTALS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
d AS (SELECT *, CASE WHEN value IS NULL THEN NULL ELSE {duckdb_utf8('value')} END AS line FROM r),
w AS (
  SELECT topic, "partition", "offset",
         unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM d WHERE line IS NOT NULL)
SELECT topic, word, count(*) AS n, count(DISTINCT ("partition", "offset")) AS records FROM w GROUP BY 1, 2
"""

MESSAGE_LATENESS_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM topic_messages),
l AS (
  SELECT topic, greatest(coalesce(epoch_us(max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us("timestamp"), 0), 0) AS late_us
  FROM r)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE late_us > 0) AS late_records,
       count(*) FILTER (WHERE late_us > 60000000) AS late_over_1m, coalesce(max(late_us) / 1e6, 0.0) AS max_lateness_seconds
FROM l GROUP BY topic
"""

TOPIC_MESSAGE_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages
"""

TOPIC_MESSAGE_VALUES_SQL = f"""
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN value IS NULL THEN NULL ELSE {duckdb_utf8('value')} END AS line
FROM topic_messages
"""

WORD_HEAVY_HITTERS_SQL = f"""
WITH {_TOPIC_WORDS_CTE},
c AS (SELECT topic, word, count(*) AS count_estimate FROM w GROUP BY 1, 2),
n AS (SELECT topic, count(*) AS topic_words FROM w GROUP BY 1)
SELECT topic, word, count_estimate, topic_words FROM c JOIN n USING (topic) WHERE count_estimate >= 0.005 * topic_words
"""

TRENDING_TOPIC_WORDS_SQL = f"""
WITH {_TOPIC_WORDS_CTE.replace("FROM topic_messages)", 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages))')},
c AS (SELECT epoch_us("timestamp") // 3600000000 + 1 AS h, word, count(*) AS n FROM w GROUP BY 1, 2),
b AS (SELECT *, CAST(coalesce(sum(n) OVER (PARTITION BY word ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n_before FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY h ORDER BY 24 * (n + 1) / (n_before + 24) DESC, word) AS INTEGER) AS position FROM b)
SELECT make_timestamp(h * 3600000000) AS window_end, position, word, n, n_before, (n + 1) / (n_before / 24 + 1) AS score FROM r WHERE position <= 10
"""

# Windows that end by the latest timestamp minus an hour, without records more than an hour late.
FINAL_TOPIC_WORD_COUNTS_SQL = f"""
WITH {_TOPIC_WORDS_CTE},
l AS (
  SELECT DISTINCT topic, "partition", "offset",
         epoch_us(max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset")) - epoch_us("timestamp") AS late_us
  FROM topic_messages),
k AS (SELECT w.* FROM w JOIN l USING (topic, "partition", "offset") WHERE late_us <= 3600000000)
SELECT make_timestamp(epoch_us("timestamp") // 2000000 * 2000000 + 2000000 * k) AS window_end, word, count(*) AS n
FROM k AS w, range(1, 31) r(k) GROUP BY 1, 2
HAVING window_end <= (SELECT max("timestamp") FROM topic_messages) - INTERVAL 1 HOUR
"""
