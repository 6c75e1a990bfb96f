"""Exact frequent itemsets: baskets are dealt to blocks that are mined on their own, then counts are completed.

A set that is frequent among all baskets is frequent in at least one block (Savasere et al.,
1995).  Each task turns its block into a bitmap per frequent item and finds the sets that are frequent
there.  Sets that some blocks did not report are then counted in just those blocks, from the
bitmaps.  So the baskets are shuffled once, and the counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Baskets in a block at least, and how many of them a set needs at least to be frequent in it:
#: in smaller blocks chance would make many sets frequent.
BLOCK, LEAST = 1 << 16, 64

FOUND = pa.schema([("block", pa.int32()), ("items", pa.list_(pa.string())), ("n", pa.int64()), ("bits", pa.binary())])
COUNTED = pa.schema([("items", pa.list_(pa.string())), ("n", pa.int64())])


def block_baskets(min_support: float) -> int:
    return int(max(BLOCK, LEAST / min_support))


def item_bits(items: pa.ListArray, frequent: pa.Array) -> np.ndarray:
    """A row for each frequent item, with a bit for each basket that holds it, filled up to whole 64-bit words."""
    codes = pc.index_in(items.flatten(), value_set=frequent)
    known = codes.is_valid().to_numpy(zero_copy_only=False)
    held = np.zeros((len(frequent), -(-len(items) // 64) * 64), dtype=bool)
    held[codes.drop_null().to_numpy(), pc.list_parent_indices(items).to_numpy()[known]] = True
    return np.packbits(held, axis=1).view(np.uint64)


def grown_sets(prefix: tuple, tail: np.ndarray, held: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[tuple, int]]:
    """The sets of ``prefix`` and items of ``tail`` that ``least`` baskets hold; ``held`` has the baskets of prefix and item."""
    for i, item in enumerate(tail):
        grown = (*prefix, item)
        yield grown, counts[i]
        both = held[i + 1:] & held[i]
        n = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        often = n >= least
        if often.any():
            yield from grown_sets(grown, tail[i + 1:][often], both[often], n[often], least)


def mined_block(batches: Iterator[pa.RecordBatch], frequent: list[str], min_support: float) -> Iterator[pa.RecordBatch]:
    """The sets frequent in a task's baskets, and the bitmap and count of every single item."""
    names, parts, size, block = pa.array(frequent, pa.string()), [], 0, None
    for batch in batches:
        if batch.num_rows:
            parts.append(item_bits(batch.column("items"), names))
            size, block = size + batch.num_rows, batch.column("block")[0].as_py()
    if not parts:
        return
    bits = np.concatenate(parts, axis=1)
    counts = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    rows = [{"block": block, "items": [i], "n": int(n), "bits": b.tobytes()} for i, n, b in zip(frequent, counts, bits)]
    least = max(1, int(min_support * size))
    often = np.flatnonzero(counts >= least)
    for codes, n in grown_sets((), often, bits[often], counts[often], least):
        if len(codes) > 1:
            rows.append({"block": block, "items": [frequent[c] for c in codes], "n": int(n), "bits": None})
        if len(rows) >= 10_000:
            yield pa.RecordBatch.from_pylist(rows, FOUND)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, FOUND)


def counted_in_block(sets: pa.Table, singles: pa.Table) -> pa.Table:
    """Baskets of a block that hold each of ``sets``, from the bitmaps of its items."""
    bits = {i[0]: np.frombuffer(b, np.uint64) for i, b in zip(singles["items"].to_pylist(), singles["bits"].to_pylist())}
    wanted = sets["items"].to_pylist() if bits else []
    counts = [int(np.bitwise_count(np.bitwise_and.reduce([bits[i] for i in items])).sum(dtype=np.int64)) for items in wanted]
    return pa.table([pa.array(wanted, COUNTED.field("items").type), pa.array(counts, pa.int64())], schema=COUNTED)


def frequent_sets(baskets: DataFrame, frequent: list[str], blocks: int, min_support: float, min_count: int) -> DataFrame:
    """``items`` (ascending) and ``freq`` of the sets that ``min_count`` baskets hold; ``frequent`` lists the single ones."""
    dealt = baskets.select("items").repartition(blocks).withColumn("block", F.spark_partition_id())
    mine = partial(mined_block, frequent=sorted(frequent), min_support=min_support)
    found = dealt.mapInArrow(mine, "block int, items array<string>, n bigint, bits binary")
    counts = found.select("items", "n")
    if blocks > 1:
        found = found.persist()
        everywhere = F.sequence(F.lit(0), F.lit(blocks - 1))
        lacking = found.groupBy("items").agg(F.collect_set("block").alias("_in")).where(F.size("_in") < blocks)
        lacking = lacking.select("items", F.explode(F.array_except(everywhere, "_in")).alias("block"))
        singles = found.where("bits IS NOT NULL").select("block", "items", "bits")
        rest = lacking.groupBy("block").cogroup(singles.groupBy("block")).applyInArrow(counted_in_block, "items array<string>, n bigint")
        counts = found.select("items", "n").unionByName(rest)
    return counts.groupBy("items").agg(F.sum("n").alias("freq")).where(F.col("freq") >= min_count)
