"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of the ring.  A row belongs to the first shard
clockwise of its key's point.  No shard takes more than its capacity: rows
beyond it continue clockwise to the next shard with room.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import numbered, stored, with_cell
from rivulet.sources.tables import read_table

RING_POINTS = 1 << 14
CELLS = 8


def ring_owners(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(point, shard) of every virtual node in ring order; the smaller shard wins a shared point."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            taken.setdefault(int.from_bytes(digest, "big") % RING_POINTS, shard)
    return sorted(taken.items())


def bounded_loads(loads: dict[int, int], shards: int, virtual_nodes: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Place the rows of every ring point.

    ``loads`` has the number of rows at each point.  Returns pieces
    (point, first position, end position, shard, first slot).  With no slack the
    capacities add up to the number of rows, so counts differ by one at most;
    otherwise each shard takes up to (1 + slack) times the mean.
    """
    total = sum(loads.values())
    if slack:
        room = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    owners = ring_owners(shards, virtual_nodes)
    points = [p for p, _ in owners]
    used = [0] * shards
    pieces, waiting = [], []

    def place(point: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - used[shard])
        if n > 0:
            pieces.append((point, start, start + n, shard, used[shard]))
            used[shard] += n
        return start + max(n, 0)

    for point in sorted(loads):
        at = bisect_left(points, point) % len(points)
        start = place(point, 0, loads[point], owners[at][1])
        if start < loads[point]:
            waiting.append((point, start, at))
    for point, start, at in waiting:
        while start < loads[point]:
            at = (at + 1) % len(points)
            start = place(point, start, loads[point], owners[at][1])
    return pieces


def shard_rows(docs: DataFrame, shards: int, virtual_nodes: int = 128, slack: float = 0.0) -> DataFrame:
    """Put every row into one of ``shards`` shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and
    slot (gapless from 0 in each shard).  A null text counts no bytes and has no
    checksum.  Rows with a null or repeated doc_id share a ring point and are
    placed like any other.  Other columns are ignored.  An empty table gives no
    rows.

    The driver sees one count for each of the 16,384 ring points, and the table
    of placements that is broadcast has at most two rows a point on average.
    """
    spark = docs.sparkSession
    point = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(RING_POINTS)).cast("int")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(8)).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        point.alias("point"),
    )
    rows = stored(with_cell(rows, CELLS), "shard-keys")
    loads = {r["point"]: r["count"] for r in rows.groupBy("point").count().collect()}
    pieces = spark.createDataFrame(
        bounded_loads(loads, shards, virtual_nodes, slack),
        "at int, start long, end long, shard int, first_slot long",
    )
    placed = numbered(rows, "point", ["doc_id", "text_crc32", "size"])
    inside = (F.col("point") == F.col("at")) & (F.col("position") >= F.col("start")) & (F.col("position") < F.col("end"))
    return placed.join(F.broadcast(pieces), inside).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("position") - F.col("start")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 training shards whose row counts differ by one at most."""
    placed = shard_rows(read_table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
