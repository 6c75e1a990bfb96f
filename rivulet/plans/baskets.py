"""Basket-mining queries over ``basket_lines``: itemsets at support 0.02, rules at confidence 0.6, and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import baskets as ops
from rivulet.operators import companions
from rivulet.sources.tables import read_table


def basket_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each basket line as an array of distinct item codes."""
    return ops.parse_baskets(read_table(spark, folder, "basket_lines"))


def mined(spark: SparkSession, folder: str) -> ops.Mined:
    return ops.Mined(basket_items(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Itemsets held by at least 2% of baskets, with their basket counts."""
    return mined(spark, folder).itemsets()


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules X => y with confidence at least 0.6."""
    return mined(spark, folder).rules().select("antecedent", "consequent", "confidence")


def association_rules_with_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Rules with their support and lift."""
    return mined(spark, folder).rules()


def item_support_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets holding each item and their share, every item included."""
    return ops.item_support(basket_items(spark, folder))


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of baskets per count of distinct items."""
    return ops.basket_size_histogram(basket_items(spark, folder))


def itemset_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent itemsets and rules per itemset size."""
    m = mined(spark, folder)
    return ops.itemset_size_histogram(m.itemsets(), m.rules())


def maximal_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent itemsets with no frequent proper superset."""
    return ops.maximal_itemsets(mined(spark, folder).itemsets())


def closed_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent itemsets with no proper superset of the same count."""
    return ops.closed_itemsets(mined(spark, folder).itemsets())


def rule_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Per basket, the items the mined rules predict and the basket lacks."""
    baskets = basket_items(spark, folder).cache()
    m = ops.Mined(baskets)
    return ops.recommendations(baskets, m.rules(), m.item_counts())


def rule_holdout_check(spark: SparkSession, folder: str, every: int = 5) -> DataFrame:
    """Rules mined from four fifths of the baskets, scored on every fifth one, to show which of them hold up."""
    baskets = basket_items(spark, folder)
    held_out = F.col("line_no") % every == 0
    m = ops.Mined(baskets.where(~held_out))
    return ops.tested_rules(baskets.where(held_out), m.rules(), m.item_counts())


def basket_mining_report(spark: SparkSession, folder: str) -> DataFrame:
    """The mining job's readable output: one line per itemset and one per rule."""
    m = mined(spark, folder)
    return ops.report_lines(m.itemsets(), m.rules())


def sampled_frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent itemsets with supports estimated from a uniform sample sized for error 0.005 at confidence 0.99."""
    return ops.sampled_itemsets(basket_items(spark, folder))


def frequent_item_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of items linked by frequent pairs."""
    from rivulet.session import checkpoint_root

    checkpoint_root(spark)
    return ops.pair_clusters(mined(spark, folder).itemsets())


# Baskets in SQL: strip characters up to U+0020 at both ends, split at single spaces, keep first copies.
_BASKETS_CTE = """
s AS (SELECT line_no, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM basket_lines),
b AS (
  SELECT line_no, list_distinct(CASE WHEN t = '' THEN [''] ELSE string_split(t, ' ') END) AS items_set,
         CASE WHEN t = '' THEN [''] ELSE string_split(t, ' ') END AS raw_items
  FROM s)
"""

ITEM_SUPPORT_COUNTS_SQL = f"""
WITH {_BASKETS_CTE},
e AS (SELECT DISTINCT line_no, unnest(raw_items) AS item FROM b)
SELECT item, count(*) AS baskets, count(*) / (SELECT count(*) FROM basket_lines)::DOUBLE AS support
FROM e GROUP BY item
"""

BASKET_SIZE_HISTOGRAM_SQL = f"""
WITH {_BASKETS_CTE}
SELECT CAST(len(list_distinct(raw_items)) AS INTEGER) AS size, count(*) AS baskets FROM b GROUP BY 1
"""


def read_basket_file(spark: SparkSession, path: str) -> DataFrame:
    """Baskets from a text file, one per line; lines are cut at LF only, so a trailing CR stays and is stripped."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return ops.parse_baskets(lines, keep=())


def mine_basket_file(spark: SparkSession, path: str, out: str, min_support: float = ops.MIN_SUPPORT,
                     min_confidence: float = ops.MIN_CONFIDENCE, num_partitions: int | None = None) -> DataFrame:
    """The mining job: read the basket file, mine itemsets and rules, write them as text under ``out/kind=<kind>/``.

    Returns the written lines (``kind``, ``line``).  Nothing is gathered on the
    driver: the lines are written by the executors.
    """
    m = ops.Mined(read_basket_file(spark, path), min_support, min_confidence, num_partitions)
    report = ops.report_lines(m.itemsets(), m.rules())
    report.select("line", "kind").write.mode("overwrite").partitionBy("kind").text(out)
    return spark.read.option("lineSep", "\n").text(out).select(F.col("kind").cast("string"), F.col("value").alias("line"))


def item_companions(spark: SparkSession, folder: str) -> DataFrame:
    """For every item, the ten other items whose baskets overlap most with its own."""
    return companions.item_companions(ops.parse_baskets(read_table(spark, folder, "basket_lines")))


ITEM_COMPANIONS_SQL = f"""
WITH {_BASKETS_CTE},
i AS (SELECT line_no, unnest(list_distinct(raw_items)) AS item FROM b),
f AS (SELECT item, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.item, b.item AS companion, count(*) AS baskets FROM i a JOIN i b ON a.line_no = b.line_no AND a.item <> b.item GROUP BY 1, 2),
q AS (SELECT p.*, baskets / (f.n + g.n - baskets) AS similarity FROM p JOIN f USING (item) JOIN f g ON g.item = p.companion),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY item ORDER BY similarity DESC, companion) AS INTEGER) AS position FROM q)
SELECT item, position, companion, baskets, similarity FROM r WHERE position <= 10
"""
