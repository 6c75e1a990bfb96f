"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight
(Efraimidis and Spirakis).  Each source repeats its documents for as many
complete epochs as fit in its target, then takes documents in key order until
the rest of the target is filled.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored, word_count
from rivulet.sources.tables import read_table

#: Key ranges in which sizes are summed before single documents are sorted.
RANGES = 4096
SOURCE_WEIGHTS = (3, 1, 2)


def text_quality(text: Column) -> Column:
    """Quality weight from 0.05 to 1: the share of letters and white space in the text, squared."""
    share = F.length(F.regexp_replace(text, r"[^\p{L}\s]++", "")) / F.nullif(F.length(text), F.lit(0))
    return F.greatest(F.coalesce(share * share, F.lit(0.0)), F.lit(0.05))


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """Add weight and target to a table of (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times the total size.  No target exceeds ``most`` times its source's
    size: with sources sorted by (cap / weight), those below the final level keep
    their cap and the others get level times weight.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    t = sizes.withColumn("weight", weight).withColumn("cap", F.lit(most) * F.col("source_size"))
    t = t.withColumn("ratio", F.col("cap") / F.col("weight"))
    earlier = everything.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    t = t.withColumn("level", rest / left)
    level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return t.select("source", "source_size", target.alias("target"))


def with_draw(docs: DataFrame, seed: int) -> DataFrame:
    """Add the document's exponential key and the range it falls in.

    The key depends on doc_id, text and seed alone, so that reruns agree.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11)
    key = -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / text_quality(F.col("text"))
    ranked = F.least(F.floor(F.lit(RANGES) * (1 - F.exp(-F.col("draw")))), F.lit(RANGES - 1)).cast("int")
    return docs.withColumn("draw", key).withColumn("draw_range", ranked)


def mix_plan(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = SOURCE_WEIGHTS, seed: int = 17) -> DataFrame:
    """One row per source: how often it repeats in full, and the last key of its partial epoch.

    Prefix sums run over 4,096 key ranges of each source; only the documents of the
    range in which the target is reached are sorted one by one.
    """
    rows = docs.select("doc_id", "source", "text")
    rows = with_draw(rows, seed).select("doc_id", "source", word_count(F.col("text")).alias("size"), "draw", "draw_range")
    rows = stored(rows, "mix-draws")
    ranges = rows.groupBy("source", "draw_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), share, most, weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = targets.withColumn("epochs", epochs).withColumn("partial", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = stored(targets, "mix-targets")

    by_range = Window.partitionBy("source").orderBy("draw_range").rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(by_range), F.lit(0)))
    t = targets.select(F.col("source").alias("of"), "partial")
    last = summed.join(t, F.col("source").eqNullSafe(F.col("of"))).where(
        (F.col("before") < F.col("partial")) & (F.col("before") + F.col("range_size") >= F.col("partial"))
    )
    last = last.select("of", "partial", "before", F.col("draw_range").alias("last_range"))
    in_last = rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("draw_range") == F.col("last_range")))
    by_draw = Window.partitionBy("of").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(by_draw), F.lit(0)) + F.col("size") / 2
    ends = (
        in_last.withColumn("reached", reached)
        .groupBy("of", "last_range")
        .agg(F.max(F.when(F.col("reached") <= F.col("partial"), F.col("draw"))).alias("last_draw"))
    )
    # Written out, so that Spark knows its size and sends a small plan to the documents, not the texts to the plan.
    return stored(targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "partial"), "mix-plan")


def mix_rows(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add source_size, target and copies (how often the mix repeats the row) to every row.

    The plan has one row per source; Spark broadcasts it if it is small.
    """
    plan = plan.withColumnRenamed("source", "plan_source")
    partial = (F.col("draw_range") < F.col("last_range")) | (
        (F.col("draw_range") == F.col("last_range")) & (F.col("draw") <= F.col("last_draw"))
    )
    copies = F.col("epochs") + F.coalesce(partial, F.lit(False)).cast("int")
    joined = with_draw(docs, seed).join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    return joined.withColumn("copies", copies).drop("plan_source", "epochs", "last_range", "last_draw", "draw", "draw_range")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all words.

    Returns doc_id, size (words), source_size, target (words of its source) and
    taken (words that the mix takes from the document, repeats counted).  Null
    texts have no words.  Null is a source of its own, after the others.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix_rows(docs, mix_plan(docs)).withColumn("size", word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
