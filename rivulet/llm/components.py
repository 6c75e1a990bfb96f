"""Connected components of a link table, by alternating large and small stars.

Joins are merges: tables that grow with the links would fill the driver if they were broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.col("node").alias("at"), F.least("node", "least").alias("low"))
    larger = both.where("other > node")
    return larger.join(least.hint("merge"), F.col("node") == F.col("at")).select(F.col("other").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "at")
    joined = links.join(least.hint("merge"), F.col("high") == F.col("at"))
    moved = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select(F.col("at").alias("high"), F.col("least").alias("low")).union(moved).distinct()


def component_of(links: DataFrame) -> DataFrame:
    """(node, component) for every node of a table of links between two numbers.

    The component is the smallest node reachable.  Links may repeat, run either
    way or join a node to itself; a node linked only to itself is left out.  The
    number of rounds grows with the logarithm of the longest path, and each round
    is written to the shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    links, seen = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
