"""Stream jobs on small landing folders the tests write: batches, restarts, replays and refusals."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from rivulet.sources.feeds import  collector_streams
from rivulet.streaming import collector_job as C

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def land(root, name, lines, at_seconds):
    path = os.path.join(root, "incoming", "roster", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write("".join(line + "\n" for line in lines).encode("utf-8"))
    ns = int((T0 + dt.timedelta(seconds=at_seconds)).timestamp()) * 1_000_000_000
    os.utime(path, ns=(ns, ns))
    return path


def store_rows(df):
    return sorted((r["key"], r["teamId"], r["numRows"]) for r in df.collect())


@pytest.fixture()
def landing(scratch):
    land(scratch, "r0.csv", ["x,1,X,1", "y,1,Y,1", "x,1,X,1"], 1)
    land(scratch, "r1.csv", [], 5)
    land(scratch, "r2.csv", ["z,1,X,2", "short,1", "﻿id,yearId,teamId,rank"], 9)
    land(scratch, "r3.csv", ["q,1,X,3\r"], 10)
    return scratch


EXPECTED = [
    ("1767571204000 ms", "X", 2),
    ("1767571204000 ms", "Y", 1),
    ("1767571212000 ms", "X", 2),
    ("1767571212000 ms", "teamId", 1),
]


def test_collector_job_and_event_ingest(spark, scratch):
    # Made-up collector events, one of them malformed.
    rows = [
        ("a:1", T0 + dt.timedelta(seconds=1), b'h1 - - [05/Jan/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1'),
        ("a:1", T0 + dt.timedelta(seconds=1), b'h1 - - [05/Jan/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1'),
        ("b:2", T0 + dt.timedelta(seconds=50), b"h2 500 1"),
        ("b:2", T0 + dt.timedelta(seconds=51), b"nospace"),
    ]
    feeds = {}
    for feed in ("a:1", "b:2"):
        folder = os.path.join(scratch, feed.replace(":", "_"))
        spark.createDataFrame([r[1:] for r in rows if r[0] == feed], "received_at timestamp, body binary").write.parquet(folder)
        feeds[feed] = folder
    job = C.RequestSummaryJob(spark, feeds, os.path.join(scratch, "out"), echo=None)
    job.start("available_now").awaitTermination()
    got = sorted((r["key"], r["referer"], r["numRequests"]) for r in job.read_store().collect())
    assert got == [("1767571245000 ms", "h1", 2), ("1767571290000 ms", "h2", 1)]
    C.ingest_events(spark, {"b:2": feeds["b:2"]}, os.path.join(scratch, "raw"), os.path.join(scratch, "c")).awaitTermination()
    assert C.read_events_table(spark, os.path.join(scratch, "raw")).count() == 2
    C.archive_events(spark, feeds, os.path.join(scratch, "arch"), os.path.join(scratch, "c2")).awaitTermination()
    arch = C.read_archive(spark, os.path.join(scratch, "arch"))
    assert arch.count() == 4 and arch.where(F.col("feed") == "a:1").count() == 2
    assert collector_streams(spark, feeds).isStreaming


def test_fail_mode_of_the_access_log_rule(spark):
    from rivulet.operators import logs as L

    ok = spark.createDataFrame([("f", T0, bytearray(b"h1 200 5"))], "feed string, received_at timestamp, body binary")
    assert L.fail_on_malformed(ok).select("feed").count() == 1
    bad = spark.createDataFrame([("f", T0, bytearray(b"nospace"))], "feed string, received_at timestamp, body binary")
    with pytest.raises(Exception, match="malformed access-log line"):
        L.fail_on_malformed(bad).select("feed").collect()


def test_running_requests_per_referer_across_restarts(spark, scratch):
    # Made-up collector events in four files, read one file per batch.
    folder = os.path.join(scratch, "feed")
    bodies = [b"h1 200 1", b"h2 500 1", b"h1 404 1", b"bad", b"h3 200 1", b"h1 200 1"]
    for i in range(0, len(bodies), 2):
        part = [(T0 + dt.timedelta(seconds=i + j), bytearray(b)) for j, b in enumerate(bodies[i:i + 2])]
        spark.createDataFrame(part, "received_at timestamp, body binary").coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
        time.sleep(0.05)
    feeds = {"a:1": os.path.join(folder, "*")}
    table, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    C.RunningRequests(spark, feeds, table, ckpt, max_files=1).start().awaitTermination()
    job = C.RunningRequests(spark, feeds, table, ckpt)
    job.start().awaitTermination()
    assert sorted(map(tuple, job.read().collect())) == [("h1", 3), ("h2", 1), ("h3", 1)]


def test_old_files_and_empty_feeds_are_read(spark, scratch):
    from rivulet.sources import feeds, landing

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for name, age in (("new.csv", 0), ("old.csv", 8 * 86400)):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.write(name)
        os.utime(path, (1_760_000_000 - age,) * 2)

    def drained(stream, name):
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        return spark.table(name).count()

    assert drained(landing.landed_lines(spark, folder), "aged_lines") == 2
    assert drained(feeds.collector_stream(spark, "made-up:1", os.path.join(scratch, "none")), "empty_feed") == 0
