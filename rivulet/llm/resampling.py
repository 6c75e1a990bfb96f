"""Importance resampling: draw documents that look like a target collection.

Features are runs of words, hashed into a fixed number of buckets.  The logarithm of
how much more often the target fills a bucket than the documents do is the bucket's
gain.  Documents with a high mean gain, plus noise that makes this a draw without
replacement, come first.

The bucket is a CRC of the feature's bytes.  Distinct features of one length form the
rows of a byte matrix, and the CRCs of all its rows advance together, a column at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.common import ranked, stored
from rivulet.sources.tables import read_table

#: Bytes of texts whose features are hashed together.
TOGETHER = 1 << 23


def _letters() -> bytes:
    """Maps A-Z to lower case and every ASCII character other than letters and digits to a blank."""
    return bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _crc_steps() -> np.ndarray:
    """What each low byte adds to a reflected CRC-32 when that byte is shifted out."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (steps >> 1)
    return steps


LETTERS, CRC_STEPS = _letters(), _crc_steps()


def crc_buckets(features: Iterable[bytes], buckets: int) -> dict[bytes, int]:
    """The CRC-32, modulo ``buckets``, of every distinct feature."""
    by_length: dict[int, list[bytes]] = {}
    for feature in dict.fromkeys(features):
        by_length.setdefault(len(feature), []).append(feature)
    found = {}
    for length, group in by_length.items():
        columns = np.ascontiguousarray(np.frombuffer(b"".join(group), np.uint8).reshape(len(group), length).T)
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in columns:
            crc = CRC_STEPS[(crc ^ column) & 255] ^ (crc >> 8)
        found.update(zip(group, ((crc ^ 0xFFFFFFFF) % buckets).tolist()))
    return found


def runs_of_words(text: bytes, longest: int) -> tuple[int, list[bytes]]:
    """Number of words of a text, and all its runs of 1 to ``longest`` words."""
    words = text.translate(LETTERS).split()
    features = list(words)
    for length in range(2, longest + 1):
        features += map(b" ".join, zip(*(words[i:] for i in range(length))))
    return len(words), features


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches with their texts, cut where the texts of a batch are large."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(column)], dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            yield part, [t.as_py() or b"" for t in part.column(column)]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Every task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, part in _slices(batches, 0):
            times = Counter()
            for text in part:
                times.update(runs_of_words(text, longest)[1])
            places = crc_buckets(times, buckets)
            np.add.at(total, [places[f] for f in times], list(times.values()))
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's share in the target and in the source, each count raised by one, rounded down."""
    sums = int(source.sum()) + len(source), int(target.sum()) + len(target)
    pairs = zip(source.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * sums[0] / ((s + 1) * sums[1]))) for s, t in pairs], dtype=np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, the more likely the more they look like the target.

    Returns every row of ``docs`` as doc_id, n_features, weight, score and rank: 1, 2, 3...
    for the rows drawn, best first, null for the others.  Texts are compared by their runs
    of 1 to ``longest`` words.  ``weight`` is the mean gain of a document's features,
    ``score`` adds noise that depends on doc_id and seed alone, so reruns draw the
    same rows.  Equal scores go by doc_id.  A null text has no words and is never drawn.
    A null doc_id draws its noise as the empty string does, and repeated rows are
    ranked one after another.  Either table may be empty.  Other columns are ignored.
    """
    source = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    gains = bucket_gains(bucket_counts(source, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in _slices(batches, 1):
            words, features = zip(*(runs_of_words(text, longest) for text in part)) if part else ((), ())
            gain = {f: int(gains[b]) for f, b in crc_buckets((f for some in features for f in some), buckets).items()}
            weights = [sum(map(gain.__getitem__, some)) // len(some) if some else 0 for some in features]
            columns = [np.array(c, dtype=np.int64) for c in (words, list(map(len, features)), weights)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_words long, n_features long, weight long")])
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = stored(source.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + noise), "resampling-scores")
    able = F.col("n_words") >= least_words
    places = scored.where(able).count() * percent // 100
    placed = ranked(scored.where(able), [F.desc("score"), F.asc("doc_id")])
    placed = placed.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")))
    rows = placed.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents so that their words come near those of the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
