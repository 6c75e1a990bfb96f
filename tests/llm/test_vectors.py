"""Vector search and embedding groups against brute force, on small made-up vectors with odd ones."""

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import embeddings, search

SCHEMA = "vec_id long, label int, embedding array<float>, links string"
ODD = [(900, 1, None, ""), (901, 1, [], ""), (902, 1, [None] * 8, ""), (903, 1, [float("nan")] * 8, ""), (904, 1, [0.0] * 8, ""), (905, None, [1.0] * 8, "")]


def made_up():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))
    x = np.repeat(centres, 30, axis=0) + rng.normal(size=(270, 8)) * rng.choice([0, 0.05, 0.3], (270, 1))
    return x.astype(np.float32)


def test_embedding_groups_match_brute_force(spark):
    x = made_up()
    table = spark.createDataFrame([(i, i % 2, v.tolist(), "") for i, v in enumerate(x)] + ODD, SCHEMA)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_embeddings(table, 0.98, shard_rows=50).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.arange(len(x)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    component = np.arange(len(x))
    for _ in x:
        component = np.where(linked, component, len(x)).min(axis=1)
    assert all(got[i] == (linked[i].sum() - 1, component[i]) for i in range(len(x)))
    assert all(got[r[0]] == (0, r[0]) for r in ODD)
    finer = embeddings.near_embeddings(table, 0.98, shard_rows=7).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in finer} == got
    assert embeddings.near_embeddings(table.where("false"), 0.98).count() == 0


def test_few_links_between_large_shards_are_all_found(spark):
    rng = np.random.default_rng(0)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    crowd = unit(rng.normal(size=(10, 16)))[rng.integers(0, 10, 5600)] + 0.25 * rng.normal(size=(5600, 16)) / 4
    alone = unit(rng.normal(size=(400, 16)))
    x = np.vstack([crowd, alone, alone + 0.1 * rng.normal(size=(400, 16)) / 4]).astype(np.float32)
    table = spark.createDataFrame([(i, 1, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)
    got = {r["vec_id"]: r["n_links"] for r in embeddings.near_embeddings(table, 0.98, shard_rows=3200).collect()}
    exact = unit(x.astype(float))
    links = (exact @ exact.T >= 0.98).sum(axis=1) - 1
    assert [got[i] for i in range(len(x))] == links.tolist()


def test_cells_left_out_hold_no_links():
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(1000, 32)), 3, axis=0) + 0.1 * rng.normal(size=(3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for least in (0.98, 0.9, -0.5):
        own, visited = embeddings.cells_to_visit(x, np.vstack([x[:120:3], x[:1]]), least)  # one centre twice
        query, node = np.nonzero(x @ x.T >= least)
        assert visited[query, own[node]].all()
        assert least < 0.98 or visited.mean() < 0.5


def test_top_matches_are_exact(spark):
    x = np.random.default_rng(5).integers(-3, 4, (150, 4))  # few values, so that there are many ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    got = search.top_matches(table, F.col("vec_id") % 10 == 0, k=5, query_rows=4, shard_rows=2).collect()
    scores = x @ x.T
    expected = {(i, n + 1, j, scores[i, j]) for i in range(0, 150, 10) for n, j in enumerate(sorted(set(range(150)) - {i}, key=lambda j: (-scores[i, j], j))[:5])}
    assert {tuple(r) for r in got} == expected
    assert len(search.top_matches(table.where("vec_id < 3"), F.col("vec_id") == 0, k=5).collect()) == 2
    assert search.top_matches(table.where("false"), F.lit(True), k=5).count() == 0
