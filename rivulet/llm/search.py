"""Exact top-k search by inner product, in tiles of queries and candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored, with_cell
from rivulet.llm.vectors import is_finite
from rivulet.sources.tables import read_table

FAN_IN = 64
#: Queries whose scores are in memory together.
AT_ONCE = 128
PARTIAL = "query_id long, shard long, vec_id long, score long"


def _matrix(table: pa.Table, number: str, vector: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a tile's side; all vectors of a tile have one length."""
    flat = table.column(vector).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table.column(number).to_numpy(), flat.reshape(table.num_rows, -1)


def tile_top(k: int):
    """The function that scores one tile and keeps each query's best k."""

    def score(key: tuple, queries: pa.Table, shard: pa.Table) -> pa.Table:
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "shard", "vec_id", "score")})
        if not queries.num_rows or not shard.num_rows:
            return empty
        (query_ids, q), (ids, x) = _matrix(queries, "query_id", "query"), _matrix(shard, "vec_id", "vector")
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], x[order]
        largest = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(q.shape[1], 1)
        if largest < 2**53:  # doubles hold every sum exactly, and their matrix product is the fast one
            q, x = q.astype(np.float64), x.astype(np.float64)
        out = []
        for i, row in ((i + j, row) for i in range(0, len(q), AT_ONCE) for j, row in enumerate(q[i : i + AT_ONCE] @ x.T)):
            other = np.flatnonzero(ids != query_ids[i])
            row = row[other]
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                keep = np.flatnonzero(row >= least)
                other, row = other[keep], row[keep]
            best = np.argsort(-row, kind="stable")[:k]  # candidates are in order of id, so ties go to the smaller
            out.append((np.full(len(best), query_ids[i]), ids[other[best]], row[best].astype(np.int64)))
        query, vec, value = (np.concatenate(c) for c in zip(*out))
        return pa.table({"query_id": query, "shard": np.full(len(query), key[2].as_py()), "vec_id": vec, "score": value})

    return score


def top_matches(vectors: DataFrame, is_query: Column, k: int, query_rows: int = 4096, shard_rows: int = 16_384) -> DataFrame:
    """Each query's k best rows other than itself: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and vector (array of long).  Queries and candidates are
    dealt into blocks; each pair of blocks is one tile of a matrix product that
    keeps k rows a query.  The lists are merged 64 shards at a time.  Ties go to the
    smaller vec_id.  Vectors are compared only with others of their length.  A
    query with fewer than k others gets them all.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "vector", is_query.alias("is_query"))
    counts = rows.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    shards, blocks = -(-counts[0] // shard_rows) or 1, -(-counts[1] // query_rows) or 1
    rows = stored(with_cell(rows, shards).withColumn("width", F.size("vector")), "search-vectors")
    candidates = rows.select("vec_id", "vector", "width", F.col("cell").cast("long").alias("shard"))
    candidates = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    queries = rows.where("is_query").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("width").alias("width"), block.alias("block")
    )
    queries = queries.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    tile = ["width", "block", "shard"]
    lists = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(tile_top(k), PARTIAL)
    while True:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        best = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest rows, by integer inner product, of every embedding whose vec_id is divisible by 50.

    Components are scaled by 256 and rounded down.  Vectors that are null or hold
    null or non-finite components take no part.
    """
    table = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_matches(table.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0, k=5)
