"""Baskets: parse item lines and mine frequent itemsets and association rules.

A basket line is stripped at both ends of every character up to U+0020, split
at every single space (trailing empty items dropped, inner ones kept, an empty
line giving ``['']``), and a repeated item is kept once at its first place.
Items are text, so '007' and '7' differ and the empty item is an item.

The frequent single items (at most ``1 / minSupport`` times the mean basket size of them) are
counted and shared.  Larger sets are mined from bitmaps of these items in blocks of baskets
(:mod:`rivulet.operators.itemsets`).  Where supports are so low that a block's bitmaps would not fit
a task, Spark ML's FP-growth mines them.
Everything downstream (rules, lift, maximal and closed sets, recommendations)
is joins and aggregates over the mined itemsets, which stay distributed.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import shortest_decimal, split_keep_inner, strip_controls
from rivulet.operators.itemsets import block_baskets, frequent_sets

MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.6


def parse_baskets(lines: DataFrame, line_col: str = "line", keep=("line_no",)) -> DataFrame:
    """One basket of distinct items per line, items in line order."""
    items = F.array_distinct(split_keep_inner(strip_controls(line_col), " "))
    return lines.select(*keep, items.alias("items"))


#: Bytes of a block's bitmaps at most; above that FP-growth takes over.
BITMAP_BYTES = 256 << 20


class Mined:
    """Frequent itemsets and rules of a set of baskets, plus the basket count N.

    ``num_partitions`` bounds the tasks that mine.
    """

    def __init__(self, baskets: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE, num_partitions: int | None = None,
                 bitmap_bytes: int = BITMAP_BYTES):
        self.baskets = baskets.select("items").cache()
        self.n = self.baskets.count()
        self.min_support = min_support
        self.min_confidence = min_confidence
        min_count = max(1, math.ceil(min_support * self.n))
        singles = self.baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
        frequent = [r["item"] for r in singles.where(F.col("n") >= min_count).select("item").collect()]
        blocks = max(1, min(self.n // block_baskets(min_support), num_partitions or self.n))
        if len(frequent) * self.n / blocks / 8 <= bitmap_bytes:
            sets = frequent_sets(self.baskets, frequent, blocks, min_support, min_count)
        else:
            fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
            sets = (fp.setNumPartitions(num_partitions) if num_partitions else fp).fit(self.baskets).freqItemsets
        # Itemsets feed both the itemset output and rule generation; keep them instead of mining twice.
        self._sets = sets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")).persist()

    def itemsets(self) -> DataFrame:
        """``items`` sorted ascending in byte order, ``freq`` the number of baskets holding them all."""
        return self._sets

    def item_counts(self) -> DataFrame:
        """Baskets holding each frequent item, which every item of a rule is."""
        singles = self.itemsets().where(F.size("items") == 1)
        return singles.select(F.col("items")[0].alias("item"), F.col("freq").alias("baskets"))

    def rules(self) -> DataFrame:
        """Rules X => y with ``confidence = freq(X + y) / freq(X)``, plus ``support`` and ``lift``."""
        held = self.itemsets().select(F.col("items").alias("antecedent"), F.col("freq").alias("_held"))
        rules = _one_smaller(self.itemsets()).withColumnRenamed("items", "antecedent").join(held, "antecedent")
        rules = rules.withColumn("confidence", F.col("parent_freq") / F.col("_held")).where(F.col("confidence") >= self.min_confidence)
        n = F.lit(float(max(1, self.n)))
        return rules.join(self.item_counts(), "item").select(
            "antecedent",
            F.array("item").alias("consequent"),
            "confidence",
            (F.col("parent_freq") / n).alias("support"),
            (F.col("confidence") / (F.col("baskets") / n)).alias("lift"),
        )


def item_support(baskets: DataFrame) -> DataFrame:
    """Baskets holding each item (a repeated item counts once) and their share of all baskets."""
    n = baskets.count()
    counts = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    return counts.withColumn("support", F.col("baskets") / F.lit(float(n)) if n else F.lit(None).cast("double"))


def basket_size_histogram(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy(F.size("items").alias("size")).agg(F.count(F.lit(1)).alias("baskets"))


def itemset_size_histogram(itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """Frequent itemsets and rules per itemset size; a rule's size is its antecedent plus one."""
    sets = itemsets.groupBy(F.size("items").alias("size")).agg(F.count(F.lit(1)).alias("itemsets"))
    rule_sizes = rules.groupBy((F.size("antecedent") + F.size("consequent")).alias("size")).agg(
        F.count(F.lit(1)).alias("rules")
    )
    return sets.join(rule_sizes, "size", "left").select(
        "size", "itemsets", F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules")
    )


def _one_smaller(itemsets: DataFrame) -> DataFrame:
    """Every subset with one item fewer of each itemset of two or more items, with that ``item`` and the parent's freq.

    Downward closure makes these enough: if S has a frequent proper superset,
    it has one with exactly one more item.
    """
    big = itemsets.where(F.size("items") >= 2)
    with_pos = big.select("items", "freq", F.posexplode("items").alias("_i", "_item"))
    return with_pos.select(
        F.filter("items", lambda x, i: i != F.col("_i")).alias("items"), F.col("_item").alias("item"), F.col("freq").alias("parent_freq")
    )


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no frequent proper superset."""
    covered = _one_smaller(itemsets).select("items").distinct()
    return itemsets.join(covered, "items", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no proper superset of the same freq.

    If a superset T of S has freq(T) = freq(S), so does every set between
    them, in particular one with a single extra item.
    """
    same = _one_smaller(itemsets).select("items", F.col("parent_freq").alias("freq")).distinct()
    return itemsets.join(same, ["items", "freq"], "left_anti")


def _rules_met(
    baskets: DataFrame, rules: DataFrame, item_counts: DataFrame, broadcast_bytes: int, how: str, also=None
) -> tuple[DataFrame, DataFrame]:
    """Rules (keyed, with ``_y`` for the consequent) and the baskets joined with those whose antecedent they hold.

    Each rule is keyed by the rarest item of its antecedent, and a basket meets
    only the rules keyed by one of its items; containment of the rest is checked on
    the pair, like the further condition ``also``.  Keys are frequent items, of which
    there are at most the mean basket size over the minimum support, so their list is
    sent along as a constant.  The rules are broadcast if their measured size is below ``broadcast_bytes``; otherwise the
    join shuffles and adaptive execution splits hot keys.
    """
    rarity = item_counts.select("item", F.col("baskets").alias("_count"))
    rule = ["antecedent", "_y", *[c for c in rules.columns if c not in ("antecedent", "consequent")]]
    keyed = rules.withColumn("_y", F.col("consequent")[0]).select(*rule, F.explode("antecedent").alias("item"))
    keyed = keyed.join(rarity, "item").groupBy(*rule).agg(F.min(F.struct("_count", "item")).alias("_rarest"))
    keyed = keyed.select(*rule, F.col("_rarest.item").alias("item")).persist()
    found = keyed.agg(
        F.collect_set("item").alias("keys"), F.sum(F.length(F.array_join("antecedent", " ")) + F.length("_y") + 64).alias("bytes")
    ).first()
    keys = F.array(*[F.lit(k) for k in found["keys"]]).cast("array<string>")
    held = baskets.select("line_no", "items", F.explode_outer(F.array_intersect("items", keys)).alias("item")).alias("b")
    applies = (F.col("b.item") == F.col("r.item")) & (F.size(F.array_except("r.antecedent", "b.items")) == 0)
    if also is not None:
        applies = applies & also
    small = (found["bytes"] or 0) <= broadcast_bytes
    return keyed, held.join((F.broadcast(keyed) if small else keyed).alias("r"), applies, how)


def recommendations(baskets: DataFrame, rules: DataFrame, item_counts: DataFrame, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """For each basket, the sorted distinct consequents of rules whose antecedent it holds and whose consequent it lacks.

    ``line_no`` identifies a basket.  Baskets with no prediction get an empty array.
    """
    lacks = ~F.array_contains("b.items", F.col("r._y"))
    _, matched = _rules_met(baskets, rules.select("antecedent", "consequent"), item_counts, broadcast_bytes, "left", lacks)
    return matched.groupBy("line_no").agg(F.array_sort(F.collect_set("_y")).alias("prediction"))


def tested_rules(held_out: DataFrame, rules: DataFrame, item_counts: DataFrame, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """How rules do on baskets that they were not mined from.

    ``test_baskets`` held-out baskets hold a rule's antecedent, ``test_hits`` of them its consequent
    too.  A rule that no basket matches keeps its row, with a NULL ``test_confidence``.  Every task
    first counts its own baskets, so a rule that most baskets meet costs one row a task.
    """
    keyed, matched = _rules_met(held_out, rules.select("antecedent", "consequent", "confidence"), item_counts, broadcast_bytes, "inner")
    hit = F.array_contains("b.items", F.col("r._y")).cast("bigint")
    tests = matched.groupBy("r.antecedent", "r._y").agg(F.count(F.lit(1)).alias("test_baskets"), F.sum(hit).alias("test_hits"))
    tested = keyed.drop("item").join(tests, ["antecedent", "_y"], "left")
    return tested.select(
        "antecedent",
        F.array("_y").alias("consequent"),
        "confidence",
        F.coalesce("test_baskets", F.lit(0).cast("bigint")).alias("test_baskets"),
        F.coalesce("test_hits", F.lit(0).cast("bigint")).alias("test_hits"),
        (F.col("test_hits") / F.col("test_baskets")).alias("test_confidence"),
    )


def report_lines(itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """Readable lines: '[a,b], freq' per itemset and '[a] => [c], confidence' per rule."""
    sets = itemsets.select(
        F.lit("itemset").alias("kind"),
        F.concat(F.lit("["), F.array_join(F.array_sort("items"), ","), F.lit("], "), F.col("freq").cast("string")).alias("line"),
    )
    rl = rules.select(
        F.lit("rule").alias("kind"),
        F.concat(
            F.lit("["),
            F.array_join(F.array_sort("antecedent"), ","),
            F.lit("] => ["),
            F.array_join("consequent", ","),
            F.lit("], "),
            shortest_decimal("confidence"),
        ).alias("line"),
    )
    return sets.unionByName(rl)


def pair_clusters(itemsets: DataFrame) -> DataFrame:
    """Connected components of the graph whose edges are the frequent 2-itemsets.

    Each item starts labelled by itself and repeatedly takes the smallest label
    among itself and its neighbours until no label changes (at most the graph's
    diameter plus one rounds).  Every round is a join and an aggregate; the
    labels are checkpointed each round so the plan does not grow.
    """
    pairs = itemsets.where(F.size("items") == 2).select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"))
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).cache()
    labels = edges.select(F.col("a").alias("item")).distinct().withColumn("cluster", F.col("item")).checkpoint()
    changed = 1
    while changed:
        offered = edges.join(labels.withColumnRenamed("item", "b"), "b").select(F.col("a").alias("item"), "cluster")
        new = labels.unionByName(offered).groupBy("item").agg(F.min("cluster").alias("cluster")).checkpoint()
        changed = new.join(labels.withColumnRenamed("cluster", "_old"), "item").where(F.col("cluster") != F.col("_old")).limit(1).count()
        labels = new
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster").select("item", "cluster", "cluster_size")


def sample_size(d_index: int, epsilon: float, delta: float, c: float = 0.5) -> int:
    """Baskets to sample so that every itemset's support is estimated within ``epsilon`` with probability ``1 - delta``.

    The bound of Riondato and Upfal (2014): ``(c / epsilon^2) (d + ln(1 / delta))``
    with ``d`` the d-index of the baskets (the largest d such that at least d
    baskets hold at least d items) and ``c`` about 0.5.
    """
    return math.ceil(c / epsilon**2 * (d_index + math.log(1.0 / delta)))


def d_index(baskets: DataFrame) -> int:
    """Largest d such that at least d baskets have at least d distinct items.

    Computed from the basket-size histogram, whose length is bounded by the
    largest basket, so only that small table reaches the driver.
    """
    hist = basket_size_histogram(baskets).orderBy(F.col("size").desc()).collect()
    at_least = 0
    best = 0
    for row in hist:
        at_least += row["baskets"]
        best = max(best, min(row["size"], at_least))
    return best


def sampled_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT, error: float = 0.005, confidence: float = 0.99, seed: int = 7) -> DataFrame:
    """Approximate frequent itemsets from a uniform sample of the baskets.

    Supports are estimated within ``error / 2`` of the truth with probability
    ``confidence`` (sample size from :func:`sample_size`), and the sample is
    mined at ``min_support - error / 2``.  Then every itemset with true support
    at least ``min_support`` appears, none below ``min_support - error`` does,
    and every estimate is within ``error``.  Each basket is drawn independently
    and at most once; the drawn number varies, so the share aims six standard
    deviations above the needed size.  It reaches 1 on tables no larger than that.
    """
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, support_estimate double")
    eps = error / 2.0
    needed = sample_size(d_index(baskets), eps, 1.0 - confidence)
    sample = baskets.sample(fraction=min(1.0, (needed + 6 * math.sqrt(needed)) / n), seed=seed)
    mined = Mined(sample, min_support=max(min_support - eps, 1e-9), min_confidence=1.0)
    if mined.n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, support_estimate double")
    return mined.itemsets().select("items", (F.col("freq") / F.lit(float(mined.n))).alias("support_estimate"))
