"""Whitening of vectors along their leading principal components.

The covariance matrix is never built.  Tasks multiply it with a few vectors at a
time, from centred rows, and the solver in ``eigen`` works with these products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.llm.common import stored
from rivulet.llm.eigen import leading_pairs
from rivulet.llm.vectors import is_finite
from rivulet.sources.tables import read_table

#: Vectors in one packed matrix.
PACKED = 4096
RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column; shorter rows end in zeros."""
    lengths, flat = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(column), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


def _packed(vectors: DataFrame, width: int) -> DataFrame:
    """Whole batches of vectors as the bytes of one matrix, so that each product reads them without taking lists apart."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PACKED):
                matrix = _matrix(batch.column(0).slice(start, PACKED), width)
                yield pa.RecordBatch.from_arrays([pa.array([matrix.tobytes()], pa.binary())], ["rows"])

    return vectors.mapInArrow(pack, "rows binary")


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, shape: tuple, kind: type) -> np.ndarray:
    """Sum over all packed rows of an array that ``part`` makes from a matrix of them.  Each task sends its sum, cell by cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=kind)
        for batch in batches:
            for rows in batch.column(0):
                total += part(np.frombuffer(rows.as_buffer(), np.int64).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.mapInArrow(add, f"cell long, value {'long' if kind is np.int64 else 'double'}")
    total = np.zeros(int(np.prod(shape)), dtype=kind)
    for row in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row["cell"]] = row["value"]
    return total.reshape(shape)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sum of (n x - sums)^2 over each row, in 64 bits where they suffice."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest**2 * x.shape[1] < 2**63:
        return pa.array(((n * x - sums) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return pa.array(exact.tolist(), pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Project integer vectors on their leading principal components, scaled to unit variance.

    ``vectors`` has vec_id and vector (array of long, without nulls).  Mean and
    covariance count each distinct vector once; n is their number.  Returns for every
    row and each component (from 1, by falling variance): vec_id, component, n,
    deviation (the sum over dimensions of the squared n x - sum, exact), whitened,
    explained (the component's share of the variance) and identity_error (the largest
    deviation of the whitened values' covariance from the identity, one value for all).

    A row whose vector is null has no result.  Shorter vectors count as if zeros
    followed.  There are at most as many components as dimensions.  Components
    without variance cannot be scaled: their ``whitened`` is null.  The sign of a
    component is arbitrary but the same for all rows.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "vector").where("vector is not null")
    distinct = stored(rows.select("vector").distinct(), "distinct-vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 0
    distinct = stored(_packed(distinct, width), "packed-vectors") if width else distinct
    sums = _summed(distinct, lambda x: x.sum(axis=0), width, (width,), np.int64) if width else np.zeros(0, np.int64)
    mean = sums / max(n, 1)

    def product(q: np.ndarray) -> np.ndarray:
        """The covariance matrix times the columns of q."""

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _summed(distinct, part, width, q.shape, np.float64) / n

    schema = StructType([vectors.schema["vec_id"], *StructType.fromDDL(RESULT)])
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)
    variances, axes = leading_pairs(product, width, components)
    whole = float(_summed(distinct, lambda x: np.array([((x - mean) ** 2).sum()]), width, (1,), np.float64)[0]) / n
    varied = variances > 1e-12 * whole
    scaled = axes / np.sqrt(np.where(varied, variances, np.nan))
    error = None
    if varied.any():
        error = float(np.abs(scaled[:, varied].T @ product(scaled[:, varied]) - np.eye(varied.sum())).max())
    shares = variances / whole if whole else np.full(len(variances), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(variances)
        for batch in batches:
            x = _matrix(batch.column(1), width)
            each, many = np.repeat(np.arange(len(x)), k), len(x) * k
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(many, n)),
                _deviations(x, n, sums).take(pa.array(each)),
                pa.array(((x - mean) @ scaled).ravel(), from_pandas=True),
                pa.array(np.tile(shares, len(x)), from_pandas=True),
                pa.array([error] * many, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding, in steps of 1/256.

    Vectors that are null or hold null or non-finite components are left out.
    """
    table = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    whitened = whiten(table.select("vec_id", steps.alias("vector")), components=4)
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
