"""Removal of passages that repeat across or within documents.

Every run of ``window`` words anywhere in the corpus is a reference phrase.  A
document is parsed greedily from left to right into factors, the longest
stretches made of phrases that also start elsewhere, and the words of those
factors are removed.

Indexing all phrases would cost one row a word.  Phrases are therefore first
sifted by anchors: the least hash among a phrase's 8-word runs.  Equal phrases have
equal anchors, so a phrase whose anchor occurs once is unique.  Only the others
are counted.

Of texts that occur several times, only the first is indexed.  All its phrases
are repeated, and so are those of its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored
from rivulet.sources.tables import read_table

ANCHOR = 8
#: Phrases whose anchor occurs more often are counted in cells, so that no task holds all of one.
FREQUENT = 500
NO_ID = -(1 << 63)
FACTOR = 0x9E3779B97F4A7C15


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, built from runs that double in length."""
    total = len(words) - length + 1
    result, done, part, size = np.zeros(total, dtype=np.uint64), 0, words, 1
    while length:
        if length & size:
            result = result * np.uint64(pow(FACTOR, size, 1 << 64)) + part[done : done + total]
            done += size
            length -= size
        if length:
            part = part[: len(part) - size] * np.uint64(pow(FACTOR, size, 1 << 64)) + part[size:]
            size *= 2
    result ^= result >> np.uint64(29)
    result *= np.uint64(0xBF58476D1CE4E5B9)
    return result ^ (result >> np.uint64(32))


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[: len(values) - size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def phrase_anchors(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a text, the anchor of each phrase, and the hash at each place where an anchor lies."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), dtype=np.uint64)
    if len(words) < window:
        return words, words[:0], words[:0]
    runs, width = run_hashes(words, ANCHOR), window - ANCHOR + 1
    least = sliding(np.minimum, runs, width)
    around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    return words, least, runs[sliding(np.maximum, around, width) == runs]


def kept_words(text: bytes, starts: np.ndarray, is_copy: bool, window: int) -> tuple[int, int, bytes]:
    """Words of a text, words removed, and the words left, joined by one blank.  Of a copy, every phrase is repeated."""
    words = text.split()
    if is_copy and len(words) >= window:
        return len(words), len(words), b""
    if not len(starts):
        return len(words), 0, b" ".join(words)
    starts = np.sort(starts)
    breaks = np.flatnonzero(np.diff(starts) > window)  # phrases that overlap or touch make one factor
    left, at = [], 0
    for start, last in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, len(starts) - 1)].tolist()):
        left += words[at:start]
        at = last + window
    left += words[at:]
    return len(words), len(words) - len(left), b" ".join(left)


def _columns(names: str, *values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names.split())


def repeated(table: DataFrame, what: str) -> DataFrame:
    """The rows whose value of ``what`` occurs more than once, with its number of times.

    Values are counted under their complement.  Spark therefore deals both sides of the
    join out anew, and only then can it split a frequent value over tasks.
    """
    again = table.groupBy(F.bitwise_not(what).alias("other")).agg(F.count("*").alias("times")).where("times > 1")
    again = again.select(F.bitwise_not("other").alias("again"), "times")
    return table.join(again, F.col(what) == F.col("again")).drop("again")


def repeated_in_cells(phrases: DataFrame, cells: int) -> DataFrame:
    """The rows whose phrase occurs more than once, when one phrase may hold a large share of them.

    Each phrase is counted in ``cells`` cells.  A row that is alone in its cell then meets
    one row of each other cell.
    """
    dealt = phrases.withColumn("cell", F.pmod(F.xxhash64("at", "start"), F.lit(cells)))
    here = Window.partitionBy("phrase", "cell")
    dealt = dealt.withColumns({"here": F.count("*").over(here), "nth": F.row_number().over(here.orderBy("at"))})
    dealt = dealt.withColumn("cell", F.when(F.col("nth") > 1, F.col("cell")).otherwise(-1))
    firsts = F.count("*").over(Window.partitionBy("phrase", "cell"))
    return dealt.withColumn("firsts", firsts).where("here > 1 OR firsts > 1").drop("cell", "here", "nth", "firsts")


def copied_texts(docs: DataFrame) -> DataFrame:
    """(at, is_first) of the documents whose whole text occurs more than once."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b"))
    # Grouped under a complement, so that Spark deals both sides of the join anew and can split a text with many copies.
    groups = texts.groupBy(F.bitwise_not("a").alias("other"), "b").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    groups = groups.where("copies > 1").withColumn("a", F.bitwise_not("other"))
    return texts.join(groups, ["a", "b"]).groupBy(F.col("doc_id").alias("at")).agg(F.max(F.expr("doc_id = first")).alias("is_first"))


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts anywhere else.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one
    blank).  All copies of a passage go, the first one too.  Null texts have no
    words; texts shorter than the window stay whole.  Repeated rows are copies of
    each other.  Rows that share a doc_id must share their text.  Other columns
    are ignored.

    Phrases are compared by 64-bit hashes.
    """
    # An id that is never null lets all joins below share one exchange of the texts.
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    docs = docs.select(number.alias("doc_id"), F.col("text").cast("binary"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [phrase_anchors(t.as_py() or b"", window)[2] for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x) for x in found])
            yield _columns("anchor at", np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64), ids.astype(np.int64))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, shared in zip(batch.column(0), batch.column(1), batch.column(2)):
                words, least, _ = phrase_anchors(text.as_py(), window)
                starts = np.flatnonzero(np.isin(least, shared.values.to_numpy().view(np.uint64)))
                hashes = run_hashes(words, window)[starts].view(np.int64)
                yield _columns("phrase at start", hashes, np.full(len(starts), doc_id.as_py()), starts.astype(np.int32))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                kept_words(t.as_py() or b"", s.values.to_numpy() if s.is_valid else np.zeros(0, np.int32), c.is_valid, window)
                for t, s, c in zip(*batch.columns[1:])
            ]
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    def phrases_of(anchors: str) -> DataFrame:
        """(phrase, at, start) of the phrases with these anchors, from the documents that have any."""
        some = shared.select("at", F.col(anchors).alias("shared")).where(F.size("shared") > 0)
        found = docs.join(some, F.col("doc_id") == F.col("at")).select("doc_id", "text", "shared")
        return found.mapInArrow(phrases, "phrase long, at long, start int")

    table = stored(docs.mapInArrow(anchors, "anchor long, at long"), "anchors")
    shared = repeated(table, "anchor").groupBy("at").agg(
        F.collect_set(F.when(F.col("times") <= FREQUENT, F.col("anchor"))).alias("common"),
        F.collect_set(F.when(F.col("times") > FREQUENT, F.col("anchor"))).alias("frequent"),
    )
    copied = stored(copied_texts(docs), "copied-texts")
    shared = stored(shared.join(copied.where("NOT is_first"), "at", "left_anti"), "shared-anchors")
    times = F.count("*").over(Window.partitionBy("phrase"))
    common = phrases_of("common").withColumn("times", times).where("times > 1")
    cells = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = common.select("at", "start").union(repeated_in_cells(phrases_of("frequent"), cells).select("at", "start"))
    found = found.groupBy("at").agg(F.collect_set("start").alias("starts")).join(copied, "at", "full")
    parsed = docs.join(found, F.col("doc_id") == F.col("at"), "left").select("doc_id", "text", "starts", "is_first")
    parsed = parsed.mapInArrow(parse, "doc_id long, n_words long, n_removed long, kept binary")
    return parsed.withColumns({"doc_id": F.nullif("doc_id", F.lit(NO_ID)), "kept": F.col("kept").cast("string")})


def document_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words and more that repeat anywhere in the documents, and fingerprint what is left."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
