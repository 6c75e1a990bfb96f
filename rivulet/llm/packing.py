"""Packing documents into token-budget batches with little padding.

A global histogram of lengths gives the bucket boundaries with the least padding
by dynamic programming.  Inside a bucket every row is padded to the bucket's
longest length, and batches hold as many rows as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import numbered, stored, with_cell, word_count
from rivulet.sources.tables import read_table

#: Lengths below this have a histogram bin each; each doubling above it has as many again.
FINE = 64
CELLS = 32


def length_bin(length: Column) -> Column:
    """Histogram bin of a length: exact below 128, then 64 bins for each doubling."""
    shift = F.greatest(F.floor(F.log2(length.cast("double") + 0.5)) - 6, F.lit(0)).cast("int")
    return (shift * FINE + F.floor(length / F.pow(F.lit(2.0), shift))).cast("int")


def bucket_ends(counts: np.ndarray, longest: np.ndarray, buckets: int) -> list[int]:
    """Last histogram bin of each bucket, for the least total padding.

    ``counts`` and ``longest`` describe the non-empty bins in order of length.
    A bucket from bin i to bin j pads all of its rows to ``longest[j]``.  Since
    the unpadded total is fixed, the least padded total is the least padding.
    """
    n = len(counts)
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    best = np.full(n + 1, np.inf)
    best[0] = 0.0
    choices = []
    for _ in range(min(buckets, n)):
        fresh, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        fresh[0] = 0.0
        for j in range(1, n + 1):
            cost = best[:j] + (before[j] - before[:j]) * longest[j - 1]
            cut[j] = int(np.argmin(cost))
            fresh[j] = cost[cut[j]]
        best = fresh
        choices.append(cut)
    ends, j = [], n
    for cut in reversed(choices):
        if j == 0:
            break
        ends.append(j - 1)
        j = int(cut[j])
    return ends[::-1]


def pack_rows(docs: DataFrame, buckets: int = 16, token_budget: int = 65_536) -> DataFrame:
    """Give every row a length bucket, a batch and a row in that batch.

    Length: the words of the text and one closing token, so null and empty texts
    have length 1.  Returns doc_id, length, bucket (from 0), padded_length, batch
    (from 0 in each bucket) and batch_row (from 0).  A batch holds at most
    ``token_budget`` tokens, padding included; a document longer than the budget
    has a batch of its own.  Repeated rows are packed once each.  Other columns
    are ignored.  An empty table gives no rows.

    The driver sees one row for each non-empty histogram bin: 64 for each doubling
    of the length.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", (word_count(F.col("text")) + 1).alias("length"))
    rows = stored(with_cell(rows.withColumn("bin", length_bin(F.col("length"))), CELLS), "pack-lengths")
    bins = rows.groupBy("bin").agg(F.count("*").alias("rows"), F.max("length").alias("longest")).orderBy("bin").collect()
    ends = bucket_ends(np.array([b["rows"] for b in bins]), np.array([b["longest"] for b in bins]), buckets)
    layout, start = [], 0
    for bucket, end in enumerate(ends):
        layout += [(bins[i]["bin"], bucket, bins[end]["longest"]) for i in range(start, end + 1)]
        start = end + 1
    layout = spark.createDataFrame(layout, "bin int, bucket int, padded_length long")
    placed = numbered(rows.join(F.broadcast(layout), "bin"), "bucket", ["length", "doc_id"])
    each = F.greatest(F.floor(F.lit(token_budget) / F.col("padded_length")), F.lit(1)).cast("long")
    return placed.select(
        "doc_id",
        "length",
        "bucket",
        "padded_length",
        F.floor(F.col("position") / each).cast("long").alias("batch"),
        (F.col("position") % each).cast("int").alias("batch_row"),
    )


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into batches of 65,536 tokens in 16 length buckets."""
    return pack_rows(read_table(spark, folder, "documents"))
