"""Reading the key-partitioned summary store with its declared schema."""

import os
from types import SimpleNamespace

import pyarrow as pa
import pytest
from rivulet.sources import store as stores
from rivulet.sources.store import StoreSchemaError, read_team_store, write_store


def test_store_missing_a_column_is_rejected(spark, scratch):
    path = os.path.join(scratch, "bad")
    spark.createDataFrame([("A", "1 ms")], "teamId string, key string").write.partitionBy("key").parquet(path)
    with pytest.raises(StoreSchemaError, match="numRows"):
        read_team_store(spark, path)


@pytest.mark.parametrize("bad_key", ["0 ms", "5 ms", "9 ms"])
def test_store_with_one_file_missing_a_column_is_rejected(spark, scratch, bad_key):
    path = os.path.join(scratch, "mixed")
    for key in ("0 ms", "5 ms", "9 ms"):
        row = spark.createDataFrame([("A", 1)], "teamId string, numRows bigint")
        (row.drop("numRows") if key == bad_key else row).write.parquet(f"{path}/key={key}")
    with pytest.raises(Exception, match="lacks (a )?declared column"):
        read_team_store(spark, path).groupBy("key").count().collect()


def test_mining_job_round_trip_through_text(spark, scratch):
    from rivulet.plans.baskets import mine_basket_file

    path = os.path.join(scratch, "baskets.dat")
    with open(path, "w") as f:
        f.write("1 2 3 \n1 2\r\n\n 2 3\n1 1 2 \n")
    lines = mine_basket_file(spark, path, os.path.join(scratch, "out"), min_support=0.4, min_confidence=0.6)
    got = sorted((r["kind"], r["line"]) for r in lines.collect())
    assert ("itemset", "[1,2], 3") in got and ("itemset", "[2], 4") in got
    assert ("rule", "[1] => [2], 1.0") in got
    assert all(k in ("itemset", "rule") for k, _ in got)


def test_command_line_totals_and_mine(spark, scratch, capsys):
    from rivulet.cli import main

    path = os.path.join(scratch, "store")
    write_store(spark.createDataFrame([("A", 2, "1 ms"), ("B", 1, "1 ms"), ("A", 1, "2 ms")], "teamId string, numRows bigint, key string"), path)
    main(["totals", path, "-k", "1"])
    out = capsys.readouterr().out.splitlines()
    assert out == ["bottom\t1\tB\t1", "top\t1\tA\t3"]
    baskets = os.path.join(scratch, "b.dat")
    with open(baskets, "w") as f:
        f.write("1 2\n1 2\n2\n")
    main(["mine", baskets, os.path.join(scratch, "mined"), "--support", "0.5", "--partitions", "2"])
    assert capsys.readouterr().out.startswith("wrote ")


def test_many_batches_are_written_and_listed_by_a_few_tasks_per_core(spark, tmp_path):
    path, cores = str(tmp_path / "store"), spark.sparkContext.defaultParallelism
    store = spark.range(200).selectExpr("'A' AS teamId", "id + 1 AS numRows", "concat(id, ' ms') AS key")
    write_store(store, path)
    writers = {f.name.split("-")[1] for f in (tmp_path / "store").glob("key=*/*.parquet")}
    assert len(writers) == min(cores, 200)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "listing")
    stored = read_team_store(spark, path)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= 4 * cores
    assert stored.agg({"numRows": "sum"}).first()[0] == 20100


def test_local_partitions_are_single_files_that_a_later_write_replaces(spark, tmp_path):
    schema = "teamId string, numRows bigint, key string"
    path = tmp_path / "store"
    spark.createDataFrame([("old", 9, "2 ms")], schema).write.partitionBy("key").parquet(str(path))
    rows = [("A", 1, "1 ms"), ("B", 2, "1 ms"), ("A", 3, "2 ms"), ("A", 4, "a:b+c%20/d"), ("A", 5, None)]
    for partitions in (1, 3):
        write_store(spark.createDataFrame(rows, schema), str(path), partitions=partitions)
        assert sorted(map(tuple, read_team_store(spark, str(path)).collect()), key=str) == sorted(rows, key=str)
    assert [f.suffix for f in (path / "key=1 ms").iterdir()] == [".parquet"]


def test_partition_files_are_renamed_within_their_folders(monkeypatch, tmp_path):
    task = SimpleNamespace(partitionId=lambda: 0, taskAttemptId=lambda: 7)
    monkeypatch.setattr(stores, "TaskContext", SimpleNamespace(get=lambda: task))
    moves, replace = [], os.replace
    monkeypatch.setattr(os, "replace", lambda a, b: (moves.append((os.path.dirname(a), os.path.dirname(b))), replace(a, b)))
    (tmp_path / "key=2 ms").mkdir()
    (tmp_path / "key=2 ms" / ".partial-3").touch()  # left by a write that was stopped
    rows = pa.RecordBatch.from_pydict({"teamId": ["A", "B", "A"], "numRows": [1, 2, 3], "key": ["1 ms", "1 ms", "2 ms"]})
    assert list(stores._partition_files(str(tmp_path), "key")(iter([rows]))) == []
    assert moves == [(str(tmp_path / f"key={k} ms"),) * 2 for k in (1, 2)]
