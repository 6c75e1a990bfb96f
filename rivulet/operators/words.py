"""Words of text feeds and topic messages.

A line is split into words at every single space: leading and inner empty
words are kept, trailing empty words dropped, '' gives one empty word and a
line of spaces gives none.  Tabs, punctuation, case and Unicode form stay, so
'The', 'the' and 'the,' are three words and the empty word is a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.fractions import fraction_order
from rivulet.functions.text import decode_utf8, split_keep_inner
from rivulet.functions.timecols import epoch_window_end
from rivulet.operators.logs import heavy_hitters
from rivulet.operators.summaries import ranked
from rivulet.operators.windows import sliding_counts, tumbling_counts

TOPICS = ("words.web", "words.mobile", "chat.raw", "audit.words")


def words(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of each line, with the ``keep`` columns; a NULL line gives no words."""
    return lines.select(*keep, F.explode(split_keep_inner(line_col, " ")).alias("word"))


def word_counts(word_rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per word (and ``by`` columns).  A partial aggregate, so a word as common as 'the' stays cheap."""
    return word_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def batch_word_counts(lines: DataFrame, ts: str = "received_at", interval="5 seconds") -> DataFrame:
    """Word counts per epoch-aligned arrival batch, labelled by the batch end; nothing carries over."""
    w = words(lines.withColumn("batch_end", epoch_window_end(ts, interval)), keep=("batch_end",))
    return word_counts(w, by=("batch_end",)).select("batch_end", "word", F.col("n").cast("int").alias("n"))


def top_words(word_rows: DataFrame, k: int = 100) -> DataFrame:
    return ranked(word_counts(word_rows), "n", "word", k, True).select("position", "word", "n")


def select_topics(messages: DataFrame, topics=None) -> DataFrame:
    """Messages of the listed topics (a list or a comma-separated string); all messages when None."""
    if topics is None:
        return messages
    if isinstance(topics, str):
        topics = [t.strip() for t in topics.split(",") if t.strip()]
    return messages.where(F.col("topic").isin(list(topics)))


def message_values(messages: DataFrame, topics=None) -> DataFrame:
    """Message values decoded as UTF-8 (invalid bytes replaced, NULL kept), key dropped, metadata kept."""
    return select_topics(messages, topics).select(
        "topic", "partition", "offset", "timestamp", decode_utf8("value").alias("line")
    )


def distinct_records(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; redelivered copies of a record are identical."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def message_words(messages: DataFrame, topics=None, keep=("topic", "timestamp")) -> DataFrame:
    lines = message_values(messages, topics)
    return words(lines, "line", keep=tuple(keep))


def topic_word_totals(messages: DataFrame) -> DataFrame:
    """Per (topic, word): occurrences and distinct records holding it, each record counted once.

    Counting per (record, word) first and then per (topic, word) gives the
    distinct-record count without a distinct aggregate over the hot words.
    """
    recs = distinct_records(messages)
    per_record = words(
        recs.select("topic", "partition", "offset", decode_utf8("value").alias("line")),
        "line",
        keep=("topic", "partition", "offset"),
    ).groupBy("topic", "partition", "offset", "word").agg(F.count(F.lit(1)).alias("_c"))
    return per_record.groupBy("topic", "word").agg(
        F.sum("_c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("records")
    )


def tumbling_topic_word_counts(messages: DataFrame, length="1 minute") -> DataFrame:
    w = message_words(messages)
    return tumbling_counts(w, "timestamp", ["topic", "word"], length).select("topic", "window_end", "word", "n")


def sliding_word_counts(messages: DataFrame, topics=None, length="60 seconds", slide="2 seconds") -> DataFrame:
    w = message_words(messages, topics)
    return sliding_counts(w, "timestamp", ["word"], length, slide)


def distinct_words_per_window(messages: DataFrame, length="1 hour", approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct words and total words per epoch-aligned window of record time.

    The exact form aggregates (window, word) first; the approximate form
    shuffles one HyperLogLog++ sketch per window and task.
    """
    w = message_words(messages, keep=("timestamp",)).withColumn("window_end", epoch_window_end("timestamp", length))
    if approximate:
        distinct = F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_estimate")
    else:
        distinct = F.count_distinct("word").cast("bigint").alias("distinct_words")
    return w.groupBy("window_end").agg(distinct, F.count(F.lit(1)).alias("words"))


def word_heavy_hitters(messages: DataFrame, share: float = 0.005) -> DataFrame:
    return heavy_hitters(message_words(messages, keep=("topic",)), "topic", "word", share, "count_estimate", "topic_words")


def record_lateness(records: DataFrame, earlier: DataFrame | None = None, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Add ``late_us``: how far a record's timestamp falls behind those at smaller offsets of its topic partition, at least 0.

    ``earlier`` may give the latest timestamp ``latest`` (epoch microseconds) per topic and partition
    of records that came before all of these.  The running maximum is computed in two levels so
    that no task orders a whole topic partition: inside each block of ``chunk_offsets``
    offsets, and across the per-block maxima, whose number grows only with the
    partition length over ``chunk_offsets``.  Copies of a record are equally late.
    """
    part = ["topic", "partition"]
    # The join below drops nulls in its keys; dropped here, its two sides are alike and share one scan and shuffle.
    timed = records.dropna(subset=part).withColumn("_t", F.unix_micros("timestamp"))
    timed = timed.withColumn("_block", F.coalesce(F.floor(F.col("offset") / F.lit(chunk_offsets)), F.lit(0)))
    local = timed.withColumn("_latest", F.max("_t").over(Window.partitionBy(*part, "_block").orderBy("offset")))
    blocks = timed.groupBy(*part, "_block").agg(F.max("_t").alias("latest"))
    if earlier is not None:
        blocks = blocks.unionByName(earlier.select(*part, F.lit(-1).cast("bigint").alias("_block"), "latest"))
    before = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carried", F.max("latest").over(before)).drop("latest")
    joined = local.join(blocks, [*part, "_block"])
    late = F.greatest("_latest", "_carried") - F.col("_t")
    return joined.withColumn("late_us", late).drop("_t", "_block", "_latest", "_carried")


def lateness_profile(messages: DataFrame, chunk_offsets: int = 1 << 20) -> DataFrame:
    """Per topic, how far record timestamps fall behind earlier records of the same partition."""
    recs = distinct_records(messages).select("topic", "partition", "offset", "timestamp")
    return record_lateness(recs, chunk_offsets=chunk_offsets).groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("late_us") > 0, 1)).alias("late_records"),
        F.count(F.when(F.col("late_us") > F.lit(60_000_000), 1)).alias("late_over_1m"),
        F.coalesce(F.max(F.col("late_us") / F.lit(1_000_000.0)), F.lit(0.0)).alias("max_lateness_seconds"),
    )


def trending_words(messages: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """Per hour of record time, the k words that rose most against their hourly average of the ``hours`` before.

    Each record counts once.  The score is (n + 1) / (n_before / hours + 1), compared as an
    exact fraction; ties go by word.  A word's hours are summed from those in which it
    occurs, so the sum holds at most ``hours`` rows.  Tasks cut their own words to the k best of each hour first.
    """
    hourly = message_words(distinct_records(messages), keep=("timestamp",)).withColumn("window_end", epoch_window_end("timestamp", "1 hour"))
    counts = hourly.groupBy("word", "window_end").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("_hour", F.call_function("div", F.unix_seconds("window_end"), F.lit(3600).cast("bigint")))
    trailing = Window.partitionBy("word").orderBy("_hour").rangeBetween(-hours, -1)
    counts = counts.withColumn("n_before", F.coalesce(F.sum("n").over(trailing), F.lit(0)))
    counts = counts.withColumn("_order", fraction_order((F.col("n") + 1) * hours, F.col("n_before") + hours))
    best = Window.partitionBy("window_end").orderBy(F.desc("_order"), "word")
    top = counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    score = (F.col("n") + 1) / (F.col("n_before") / hours + 1)
    return top.select("window_end", "position", "word", "n", "n_before", score.alias("score"))
