"""Near-duplicate embeddings by cosine, in tiles of two shards.

Equal vectors of a label are first folded into one.  A label of more than one shard is cut
into cells around some of its own vectors, and every vector is compared with all shards of
the cells that can hold a link of it.  Which cells can follows from the geometry, so no
link is missed.  Pairs found are verified by their cosine in double precision and united
into components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import stored
from rivulet.llm.components import component_of
from rivulet.llm.vectors import is_finite
from rivulet.sources.tables import read_table

#: Vectors are compared in single precision with this much room; every pair is verified in double precision.
MARGIN = 1e-5
#: Queries that are compared with a shard at once.
QUERIES = 512
#: Cells that a label is cut into, on average at most; a cell may hold many shards.
CELLS = 256


def _vectors(table: pa.Table, vector: str) -> np.ndarray:
    """Unit vectors in double precision."""
    x = table.column(vector).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def tile_links(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join what the given pairs of numbers join: one for each number at most."""
    names, flat = np.unique(np.concatenate([query, node]), return_inverse=True)
    a, b = flat[: len(query)], flat[len(query) :]
    least = np.arange(len(names))
    while True:
        low = np.minimum(least[a], least[b])
        fresh = least.copy()
        np.minimum.at(fresh, a, low)
        np.minimum.at(fresh, b, low)
        fresh = fresh[fresh]
        if (fresh == least).all():
            break
        least = fresh
    moved = np.flatnonzero(least != np.arange(len(names)))
    return names[moved], names[least[moved]]


def compare_shards(least: float):
    """The function that compares one block of queries with one shard."""

    def compare(key: tuple, queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not queries.num_rows or not shard.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        x, first, copies = _vectors(shard, "vector"), shard.column("first").to_numpy(), shard.column("copies").to_numpy()
        q, number = _vectors(queries, "query"), queries.column("number").to_numpy()
        rough, counts, joined = x.astype(np.float32).T, [], []
        for at in range(0, len(q), QUERIES):
            some, names = q[at : at + QUERIES], number[at : at + QUERIES]
            query, node = np.nonzero(some.astype(np.float32) @ rough >= least - MARGIN)
            good = np.zeros(len(query), dtype=bool)
            for part in range(0, len(query), 1 << 16):
                pairs = slice(part, part + (1 << 16))
                good[pairs] = np.einsum("nd,nd->n", some[query[pairs]], x[node[pairs]]) >= least
            good &= names[query] != first[node]
            query, node = query[good], node[good]
            counts.append(np.bincount(query, copies[node], len(some)).astype(np.int64))
            joined.append(tile_links(names[query], first[node]))
        a, b = tile_links(*(np.concatenate(side) for side in zip(*joined)))
        links = np.concatenate([*counts, np.zeros(len(a), dtype=np.int64)])
        return pa.table({"a": np.append(number, a), "b": np.append(number, b), "links": links})

    return compare


def cells_to_visit(x: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each unit vector, that of its nearest centre, and which cells can hold a vector with a cosine of ``least`` to it.

    A cell lies on its centre's side of the plane halfway to any other centre.  A vector whose distance
    from the plane between its own cell and another is above the sine of the angle has no link there.
    """
    near = x @ centres.T
    own = near.argmax(axis=1)
    if least <= 0:
        return own, np.ones(near.shape, dtype=bool)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = np.sqrt(max(1 - least * least, 0)) + MARGIN
    return own, near.max(axis=1, keepdims=True) - near <= reach * apart[own] + 1e-9


def _cut(folded: DataFrame, least: float, shard_rows: int) -> DataFrame:
    """Add to each vector its ``cell`` and the cells that it ``visits``.  Labels of one shard stay whole."""
    columns = ["label", "width", "vector", "first", "copies"]

    def assign(key: tuple, rows: pa.Table, centres: pa.Table) -> pa.Table:
        own, visited = np.zeros(rows.num_rows, dtype=int), np.ones((rows.num_rows, 1), dtype=bool)
        if rows.num_rows and centres.num_rows:
            own, visited = cells_to_visit(_vectors(rows, "vector"), _vectors(centres.sort_by("number"), "centre"), least)
        ends = np.append(0, np.cumsum(visited.sum(axis=1)))
        visits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(visited)[1], pa.int32()))
        return rows.select(columns).append_column("cell", pa.array(own, pa.int32())).append_column("visits", visits)

    sizes = folded.groupBy("label", "width").agg(F.count("*").alias("rows"))
    sized = folded.join(sizes, ["label", "width"]).withColumn("shards", F.ceil(F.col("rows") / shard_rows).cast("int"))
    whole = sized.where("shards = 1").select(*columns, F.lit(0).alias("cell"), F.array(F.lit(0)).cast("array<int>").alias("visits"))
    large = sized.where("shards > 1")
    drawn = F.pmod(F.xxhash64("first", F.lit(1)), F.greatest(F.lit(shard_rows), F.ceil(F.col("rows") / CELLS))) == 0
    centres = large.where(drawn).select(
        F.col("label").alias("of"), F.col("width").alias("size"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("to"),
        F.col("vector").alias("centre"), F.col("first").alias("number"),
    )
    parts = large.select(*columns, F.pmod(F.xxhash64("first"), F.col("shards")).cast("int").alias("part"))
    pairs = parts.groupBy("label", "width", "part").cogroup(centres.groupBy("of", "size", "to"))
    return whole.unionByName(pairs.applyInArrow(assign, whole.schema))


def near_embeddings(vectors: DataFrame, least: float, shard_rows: int = 4096) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    ``vectors`` has vec_id, label and embedding.  Returns vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable) and kept
    (whether that is the row itself).  Rows with a null label, and vectors that are
    null, zero or hold null or non-finite components, link with nothing.  Only
    vectors of equal length are compared.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.col("label").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = stored(rows.withColumn("vector", F.when(sound, F.col("vector"))), "embeddings")
    folded = rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    folded = stored(folded.withColumn("width", F.size("vector")), "folded-embeddings")
    cut = stored(_cut(folded, least, shard_rows), "embedding-cells")
    visits = cut.select("label", "width", F.explode("visits").alias("cell"))
    visits = visits.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("parts"))
    cells = cut.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    cells = cells.join(visits, ["label", "width", "cell"])

    def place(count: str):
        return F.pmod(F.xxhash64("first"), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    members = cut.drop("visits").join(cells, ["label", "width", "cell"]).withColumn("shard", place("shards"))
    members = members.select("label", "width", "cell", "shard", every("parts").alias("block"), "vector", "first", "copies")
    queries = cut.select("label", "width", "vector", "first", F.explode("visits").alias("cell")).join(cells, ["label", "width", "cell"])
    queries = queries.select(
        F.col("label").alias("of"), F.col("width").alias("size"), F.col("cell").alias("within"), every("shards").alias("against"),
        place("parts").alias("part"), F.col("vector").alias("query"), F.col("first").alias("number"),
    )
    tiles = queries.groupBy("of", "size", "within", "against", "part").cogroup(members.groupBy("label", "width", "cell", "shard", "block"))
    found = stored(tiles.applyInArrow(compare_shards(least), "a long, b long, links long"), "embedding-links")

    counts = found.where("a = b").groupBy("a").agg(F.sum("links").alias("links"))
    component = component_of(found.where("a != b").select("a", "b"))
    folded = folded.join(counts, F.col("first") == F.col("a"), "left").join(component, F.col("first") == F.col("node"), "left")
    folded = folded.select(
        F.col("label").alias("of"), F.col("vector").alias("same"), F.coalesce("component", "first").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    joined = rows.join(folded, (F.col("label") == F.col("of")) & (F.col("vector") == F.col("same")), "left")
    joined = joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of one label with a cosine of 0.98 or more, and keep the first of each component."""
    return near_embeddings(read_table(spark, folder, "embeddings"), least=0.98)
