"""Companions of basket items: for every item, frequent or rare, the items whose baskets overlap most with its own.

Similarity is the share of baskets with both items among those with either.  It cannot exceed the
smaller number of baskets over the larger one.  Pairs of items of like frequency are therefore
counted first.  They give each item a similarity that its last companion reaches at
least, and of the unlike pairs only those that can reach it for either item are counted.  So
an item in most baskets is not paired with every rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.fractions import fraction_order
from rivulet.session import checkpoint_root

#: Frequencies are alike up to this ratio.
ALIKE = 4


def _pairs(baskets: DataFrame, wanted) -> DataFrame:
    """Baskets of each wanted pair, the rarer item first; a basket's items are sorted by their number of baskets."""

    def with_later(item: Column, place: Column) -> Column:
        later = F.slice("items", place + 2, F.size("items"))
        return F.transform(F.filter(later, lambda other: wanted(item, other)), lambda other: F.struct(item.alias("a"), other.alias("b")))

    pairs = baskets.select(F.explode(F.flatten(F.transform("items", with_later))).alias("p"))
    counted = pairs.groupBy(F.col("p.a.item").alias("a"), F.col("p.b.item").alias("b"), F.col("p.a.n").alias("a_n"), F.col("p.b.n").alias("b_n"))
    return counted.agg(F.count(F.lit(1)).alias("baskets"))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """The k best companions of each item; tasks first cut their own lists to k."""
    either = pairs.withColumn("together", F.col("a_n") + F.col("b_n") - F.col("baskets"))
    sides = [either.select(F.col(x).alias("item"), F.col(y).alias("companion"), "baskets", "together") for x, y in (("a", "b"), ("b", "a"))]
    best = Window.partitionBy("item").orderBy(F.desc("_order"), "companion")
    lists = sides[0].unionByName(sides[1]).withColumn("_order", fraction_order(F.col("baskets"), F.col("together")))
    lists = lists.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    similarity = F.col("baskets") / F.col("together")
    return lists.select("item", "position", "companion", "baskets", similarity.alias("similarity"))


def _with_items(baskets: DataFrame, facts: DataFrame) -> DataFrame:
    """Baskets as sorted arrays of (n, ..., item), from the facts of every item."""
    rows = baskets.select("basket", F.explode("items").alias("item")).join(facts, "item")
    struct = F.struct("n", *[c for c in facts.columns if c not in ("n", "item")], "item")
    return rows.groupBy("basket").agg(F.array_sort(F.collect_list(struct)).alias("items"))


def item_companions(baskets: DataFrame, k: int = 10) -> DataFrame:
    """Per item its k most similar companions: item, position (from 1), companion, baskets, similarity.

    ``baskets`` has arrays ``items`` without repeats and a number ``line_no`` for each.  Similarities are compared as exact
    fractions, ties go by companion.  An item that is always alone gives no rows.
    """
    checkpoint_root(baskets.sparkSession)
    baskets = baskets.select(F.col("line_no").alias("basket"), "items")
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def alike(item: Column, other: Column) -> Column:
        return other["n"] <= item["n"] * ALIKE

    close = _pairs(_with_items(baskets, counts), alike).checkpoint()
    last = _ranked(close, k).where(F.col("position") == k).select("item", F.col("similarity").alias("least"))
    facts = counts.join(last, "item", "left").withColumn("least", F.coalesce("least", F.lit(0.0)))

    def can_reach(item: Column, other: Column) -> Column:
        bound = item["n"] / other["n"] * (1 + 1e-9)  # above any rounding error
        return ~alike(item, other) & (bound >= F.least(item["least"], other["least"]))

    return _ranked(close.unionByName(_pairs(_with_items(baskets, facts), can_reach)), k)
