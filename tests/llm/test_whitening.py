"""Whitening against a dense eigensolver, on made-up vectors with odd ones."""

import numpy as np
import pytest

from rivulet.llm import eigen, whitening

SCHEMA = "vec_id long, vector array<long>, n string"


def whitened(spark, x, components):
    table = spark.createDataFrame([(i, None if v is None else [int(c) for c in v], "") for i, v in enumerate(x)], SCHEMA)
    return whitening.whiten(table.repartition(3), components).orderBy("vec_id", "component").collect()


def test_components_match_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(300, 12)) @ np.diag(np.arange(12, 0, -1)) * 20).astype(np.int64)
    x = np.vstack([x, x[:50], np.repeat(x[:1], 200, axis=0)])  # repeated vectors count once
    got = whitened(spark, x, 4)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    wanted = (x - sums / n) @ axes[:, :4] / np.sqrt(values[:4])
    have = np.array([r["whitened"] for r in got]).reshape(-1, 4)
    assert np.abs(have * np.sign((have * wanted).sum(axis=0)) - wanted).max() < 1e-10
    assert [int(r["deviation"]) for r in got[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in got[:4]], values[:4] / values.sum(), rtol=1e-12)
    assert {r["n"] for r in got} == {n} and {r["identity_error"] for r in got}.pop() < 1e-10


def test_odd_vectors_have_a_defined_result(spark):
    assert whitened(spark, [None, []], 4) == []
    assert spark.createDataFrame([], SCHEMA).count() == 0 and whitened(spark, [None], 4) == []
    alone = whitened(spark, [[3, 4], [3, 4]], 4)
    assert [(r["component"], r["n"], r["whitened"], r["deviation"]) for r in alone] == [(1, 1, None, 0), (2, 1, None, 0)] * 2
    line = whitened(spark, [[0, 0, 0], [2], None], 2)  # a shorter vector ends in zeros
    assert [r["whitened"] for r in line if r["component"] == 2] == [None, None]
    assert sorted(abs(r["whitened"]) for r in line if r["component"] == 1) == pytest.approx([1, 1])
    large = whitened(spark, [[2**40, 1], [-(2**40), 0]], 1)
    assert [int(r["deviation"]) for r in large] == [(2**41) ** 2 + 1] * 2


@pytest.mark.parametrize("width, rank", [(1, 1), (10, 2), (64, 64), (300, 300), (20, 0)])
def test_leading_pairs_reach_double_precision(width, rank):
    rng = np.random.default_rng(width)
    half = rng.normal(size=(width, rank)) if rank else np.zeros((width, 1))
    matrix = half @ half.T
    values, vectors = eigen.leading_pairs(lambda q: matrix @ q, width, 4)
    scale = max(np.linalg.norm(matrix, 2), 1e-300)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * scale
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:4]).max() <= 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
