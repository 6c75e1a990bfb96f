"""Operators that place, mix and pack rows, on small made-up documents with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import mixing, packing, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, cell string, bucket string"
ODD = [
    (1, "one two three", "en", "a", 13, "x", "x", "x"),
    (2, "one two three", "en", "a", 13, "x", "x", "x"),
    (3, None, None, None, None, None, None, None),
    (4, "", "en", "b", 0, "x", "x", "x"),
    (None, "no id", "en", "b", 5, "x", "x", "x"),
    (6, "long " * 30_000, "en", None, 150_000, "x", "x", "x"),
    (6, "long " * 30_000, "en", None, 150_000, "x", "x", "x"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def many(spark):
    text = F.repeat(F.lit("word "), (F.col("id") % 90 + 1).cast("int"))
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), (F.col("id") % 5).cast("string")))
    return spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"), source.alias("source"))


@pytest.mark.parametrize("table, n", [("odd", len(ODD)), ("many", 3000)])
def test_shards_are_even_and_slots_gapless(request, table, n):
    rows = sharding.shard_rows(request.getfixturevalue(table), shards=7).toPandas()
    counts = rows.groupby("shard").slot.agg(["size", "max"])
    assert len(rows) == n and counts["size"].max() - n // 7 <= 1
    assert (counts["size"] == counts["max"] + 1).all() and not rows.duplicated(["shard", "slot"]).any()


def test_another_shard_moves_few_rows(many):
    a, b = (sharding.shard_rows(many, shards=k, slack=0.1).toPandas().set_index("doc_id").shard for k in (20, 21))
    assert (a != b.reindex(a.index)).mean() < 0.25
    assert a.value_counts().max() <= 3000 / 20 * 1.1 + 1


def test_buckets_have_least_padding():
    counts, longest = np.array([5, 1, 4, 2, 7]), np.array([1, 3, 4, 8, 9])

    def padded(ends):
        return sum(counts[a:b + 1].sum() * longest[b] for a, b in zip([0, *(e + 1 for e in ends)], ends))

    best = min(padded([i, j, 4]) for i in range(3) for j in range(i + 1, 4))
    assert padded(packing.bucket_ends(counts, longest, 3)) == best
    assert packing.bucket_ends(counts[:0], longest[:0], 3) == []


def test_batches_keep_to_the_budget(odd, many):
    for table, n in ((odd, len(ODD)), (many, 3000)):
        rows = packing.pack_rows(table, buckets=4, token_budget=500).toPandas()
        assert len(rows) == n and (rows.length <= rows.padded_length).all()
        batches = rows.groupby(["bucket", "batch"]).padded_length.agg(["sum", "size"])
        assert ((batches["sum"] <= 500) | (batches["size"] == 1)).all()


def test_mix_meets_targets_and_caps(many):
    rows = mixing.mix_rows(many, mixing.mix_plan(many)).withColumn("words", F.size(F.split(F.trim("text"), " "))).toPandas()
    by = rows.assign(taken=rows.words * rows.copies).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert abs(by.target.sum() - 1.5 * rows.words.sum()) < 1e-6 * rows.words.sum()
    assert (by.target <= 2 * by.source_size + 1e-6).all() and (abs(by.taken - by.target) <= 90).all() and rows.copies.max() <= 2


def test_mix_of_odd_rows_and_empty_tables(spark, odd):
    assert mixing.mix_rows(odd.select("doc_id", "text", "source"), mixing.mix_plan(odd)).count() == len(ODD)
    none = odd.where("false")
    assert mixing.mix_rows(none.select("doc_id", "text", "source"), mixing.mix_plan(none)).count() == 0
    assert sharding.shard_rows(none, 3).count() == 0 and packing.pack_rows(none).count() == 0
