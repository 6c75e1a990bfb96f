"""Steps that several operators share: intermediate tables, word counts and distributed row numbers."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root
from rivulet.sources.fs import remove_folder

#: A word: a run of characters other than the ASCII blank, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


#: Folders of the intermediate tables that this process wrote and still keeps.
KEPT: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    This cuts the lineage and computes the rows once.  The files outlive the
    executors that wrote them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    KEPT.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, then delete the intermediate tables that were written for it."""
    before = set(KEPT)
    result = stored(build(), name)
    for path in [p for p in KEPT[:-1] if p not in before]:
        remove_folder(spark, path)
        KEPT.remove(path)
    return result


def with_cell(df: DataFrame, cells: int) -> DataFrame:
    """Deal rows evenly into ``cells`` numbered cells, whatever they hold.

    The number depends on where a row stands in its input, so store the result
    before using it twice.
    """
    return df.withColumn("cell", F.pmod(F.monotonically_increasing_id(), F.lit(cells)).cast("int"))


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, gapless from 0 within each ``group``, to a stored table with ``cell``.

    Rows are sorted within (group, cell) only, and the counts of the cells before
    are added, so no task holds a whole group.
    """
    counts = df.groupBy(group, "cell").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy(group, "cell").orderBy(*order))
    return (
        df.withColumn("place", place)
        .join(offsets, [group, "cell"])
        .withColumn("position", F.col("offset") + F.col("place") - 1)
        .drop("place", "offset")
    )


def ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank``, gapless from 1 over the whole table, without gathering it in one task.

    Tasks sort ranges of rows, and the counts of the ranges before are added.
    """
    placed = stored(df.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("range", F.shiftright("place", 33))  # the id holds the task above the row's place in it
    counts = placed.groupBy("range").agg(F.count("*").alias("rows"), F.lit(0).alias("all"))
    before = Window.partitionBy("all").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    rank = F.col("offset") + F.col("place") - F.shiftleft("range", 33) + 1
    return placed.join(F.broadcast(offsets), "range").withColumn("rank", rank).drop("range", "place", "offset")
