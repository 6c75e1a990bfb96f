"""Tumbling and sliding window counts over a timestamp column.

Sliding windows are counted in two steps: rows are first counted per pane
(the slide interval), then a running sum over the panes of a key gives the count
of every window.  Only panes are shuffled, never the ``length / slide`` windows
that cover each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.timecols import epoch_window_end_micros, micros_of


def tumbling_counts(df: DataFrame, ts: str, keys: list[str], length, count_col: str = "n", end_col: str = "window_end") -> DataFrame:
    """Rows per epoch-aligned window of ``length`` (labelled by its end) and ``keys``."""
    return (
        df.withColumn(end_col, F.timestamp_micros(epoch_window_end_micros(ts, length)))
        .groupBy(end_col, *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


#: Window lengths in a block of time, the most that one task sums for a key.
BLOCK_LENGTHS = 64


def window_sums(panes: DataFrame, end: str, keys: list[str], count: str, length: int, slide: int) -> DataFrame:
    """Sums of pane counts per window, as (``end``, ``keys``, ``count``), for the windows that hold a pane.

    ``end`` is the end of a pane, and then of a window, as a whole number in the unit of
    ``length`` and ``slide``.  A pane's count joins the running sum at its end and leaves it
    ``length`` later; the sum holds for all windows between two changes.  Time is cut into
    blocks, so that the panes of a frequent key are dealt to many tasks.  A pane without
    an end counts as often as any other, in windows without an end.
    """
    at, block = F.col(end), length * BLOCK_LENGTHS
    edge = at - F.pmod(at, F.lit(block)) + block
    here = F.struct(edge.alias("edge"), at.alias("start"), F.least(at + length, edge).alias("stop"))
    after = F.struct((edge + block).alias("edge"), edge.alias("start"), (at + length).alias("stop"))
    parts = panes.select(*keys, F.col(count).alias("_n"), F.explode(F.when(at + length > edge, F.array(here, after)).otherwise(F.array(here))).alias("_part"))
    parts = parts.select(*keys, "_n", F.col("_part.edge").alias("_edge"), "_part.start", "_part.stop").repartition(*keys, "_edge")
    changes = F.array(F.struct(F.col("start").alias("at"), F.col("_n").alias("by")), F.struct(F.col("stop").alias("at"), (-F.col("_n")).alias("by")))
    changes = parts.select(*keys, "_edge", F.explode(changes).alias("_change")).select(*keys, "_edge", "_change.*")
    in_time = Window.partitionBy(*keys, "_edge").orderBy("at")
    sums = changes.select(*keys, "at", "by", F.sum("by").over(in_time).alias("_n"), F.lead("at").over(in_time).alias("_next"))
    timeless = F.col("at").isNull()
    sums = sums.where(F.when(timeless, F.col("by") > 0).otherwise((F.col("_next") > F.col("at")) & (F.col("_n") > 0)))
    ends = F.when(timeless, F.array("at")).otherwise(F.sequence("at", F.col("_next") - slide, F.lit(slide)))
    counted = F.when(timeless, F.col("by") * (length // slide)).otherwise(F.col("_n"))
    return sums.select(F.explode(ends).alias(end), *keys, counted.alias(count))


def sliding_counts(df: DataFrame, ts: str, keys: list[str], length, slide, count_col: str = "n", end_col: str = "window_end") -> DataFrame:
    """Rows per sliding window ``[end - length, end)`` for every ``end`` that is a multiple of ``slide``.

    Only windows holding at least one row appear, so there are no zero counts.
    """
    length_us, slide_us = micros_of(length), micros_of(slide)
    if length_us % slide_us:
        raise ValueError("window length must be a multiple of the slide")
    panes = (
        df.withColumn("_end", epoch_window_end_micros(ts, slide_us / 1_000_000))
        .groupBy("_end", *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    counts = window_sums(panes, "_end", keys, count_col, length_us, slide_us)
    return counts.select(F.timestamp_micros("_end").alias(end_col), *keys, F.col(count_col).cast("bigint").alias(count_col))
