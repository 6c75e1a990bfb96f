"""Access-log fields and page traffic on made-up events with odd ones."""

import datetime as dt

import pytest

from rivulet.operators import traffic, visits
from rivulet.sources.tables import read_table

UTC = dt.timezone.utc
GOOD = '10.0.0.1 - kim [05/Jan/2026:23:30:00 -0100] "GET /a?x=1 HTTP/1.1" 200 512'
#: Made-up bodies and whether they read as an access-log line.
BODIES = [
    (GOOD, True),
    (GOOD + ' "" "A b/1"\t \r\n', True),
    ('::1  -  -  [05/Jan/2026:23:30:00 +0000]  "POST /a"  404  -  "http://x/?q"  "agent"', True),
    ('h"x - - [05/Jan/2026:00:00:00 +0000] "GET /a\tb é  HTTP" 500 0', True),
    (GOOD + " extra", False),
    (GOOD + ' "only one"', False),
    (GOOD.replace("Jan", "jan"), False),
    (GOOD.replace("05/Jan", "31/Feb"), False),
    (GOOD.replace("GET /a", "GET  /a"), False),
    (GOOD.replace(" 200", " 2000"), False),
    (" " + GOOD, False),
    (GOOD.replace("512", "1234567890123456789"), False),
    ("", False),
    ("x" * 100_000 + " - " * 1000, False),
]


def events(spark, bodies, feed="f", at=dt.datetime(2026, 1, 6, tzinfo=UTC)):
    return spark.createDataFrame([(feed, at, bytearray(b, "utf-8")) for b in bodies], "feed string, received_at timestamp, body binary")


def test_fields_of_both_formats(spark):
    table = events(spark, [b for b, _ in BODIES])
    assert sorted(bytes(r["body"]).decode() for r in traffic.unread_events(table).collect()) == sorted(b for b, ok in BODIES if not ok)
    got = traffic.access_log_fields(table, keep=()).selectExpr("unix_seconds(log_time) AS log_time", "host", "method", "path", "status", "bytes", "referrer", "agent")
    late = int(dt.datetime(2026, 1, 6, 0, 30, tzinfo=UTC).timestamp())
    assert [tuple(r) for r in got.collect()] == [
        (late, "10.0.0.1", "GET", "/a?x=1", 200, 512, None, None),
        (late, "10.0.0.1", "GET", "/a?x=1", 200, 512, "", "A b/1"),
        (late - 3600, "::1", "POST", "/a", 404, None, "http://x/?q", "agent"),
        (late - 88_200, 'h"x', "GET", "/a\tb", 500, 0, None, None),
    ]


def test_redeliveries_change_nothing(spark):
    table = events(spark, [b for b, _ in BODIES]).unionAll(events(spark, [GOOD], feed="g"))
    later = events(spark, [b for b, _ in BODIES] * 3, at=dt.datetime(2026, 3, 1, tzinfo=UTC))
    once = sorted(map(tuple, traffic.page_traffic(table).collect()))
    assert once == sorted(map(tuple, traffic.page_traffic(later.unionAll(table).repartition(7)).collect()))
    assert once == [
        (dt.date(2026, 1, 5), "/a", 1, 1, 0, 1),
        (dt.date(2026, 1, 5), "/a\tb", 1, 1, 0, 1),
        (dt.date(2026, 1, 6), "/a", 3, 1, 1536, 0),
    ]


def test_report_is_stored_by_day(spark, scratch):
    report = traffic.page_traffic(events(spark, [b for b, _ in BODIES]))
    for _ in range(2):  # writing a day again replaces it
        assert traffic.write_page_traffic(report, f"{scratch}/report").count() == 3
    assert spark.read.parquet(f"{scratch}/report/day=2026-01-06").count() == 1
    assert traffic.write_page_traffic(report.where("false"), f"{scratch}/none").count() == 0


def visit(host, page, at, feed="f", received=0):
    """A made-up request ``at`` seconds after midnight, delivered ``received`` seconds later."""
    when = dt.datetime(2026, 1, 5, tzinfo=UTC) + dt.timedelta(seconds=at)
    body = f'{host} - - [{when:%d/%b/%Y:%H:%M:%S} +0000] "GET {page} HTTP/1.1" 200 1'
    return feed, when + dt.timedelta(seconds=received), bytearray(body, "utf-8")


def visit_table(spark, rows):
    return spark.createDataFrame(rows, "feed string, received_at timestamp, body binary")


@pytest.mark.parametrize("slice_length", ["1 second", "10 minutes", "2 days"])
def test_page_flow_across_slices(spark, slice_length):
    rows = [visit("h", "/a", 0), visit("h", "/b?x", 1800), visit("h", "/b", 3601), visit("h", "/c", 3601, received=1), visit("g", "/a", 5)]
    table = visit_table(spark, rows + [(f, t + dt.timedelta(days=9), b) for f, t, b in rows])
    got = visits.page_flow(table, slice_length=slice_length).collect()
    assert {(r["page"], r["next_page"]): (r["steps"], r["share"]) for r in got} == {
        ("/a", "/b"): (1, 0.5), ("/a", None): (1, 0.5), ("/b", None): (1, 0.5), ("/b", "/c"): (1, 0.5), ("/c", None): (1, 1.0),
    }


def test_outages_and_what_became_of_them(spark):
    # f is silent from 100 s to 4,000 s and never returns after 4,010 s; g is never silent for over half an hour.
    rows = [visit("h", "/", at) for at in (0, 100, 4000, 4010)] + [visit("h", "/g", at, "g") for at in range(0, 9000, 1500)]
    rows += [visit("h", "/lost", 200, received=3805), visit("h", "/lost", 200, received=3805), visit("h", "/soon", 3990, received=20)]
    at = lambda s: dt.datetime(2026, 1, 5) + dt.timedelta(seconds=s)
    for length in ("1 second", "1 minute", "1 day"):
        got = visits.collector_outages(visit_table(spark, rows), slice_length=length).orderBy("silent_from").collect()
        assert [tuple(r) for r in got] == [("f", at(100), at(4000), 2, 1), ("f", at(4010), None, 3, 0)]


def test_reports_of_an_empty_table(spark):
    nothing = visit_table(spark, [])
    for report in (visits.page_flow, visits.weekly_retention, visits.collector_outages):
        assert report(nothing).collect() == []


def test_retention_law(spark, sf001):
    table = visits.weekly_retention(read_table(spark, sf001, "log_events")).collect()
    first = [r for r in table if r["weeks_later"] == 0]
    hosts = traffic.access_log_fields(read_table(spark, sf001, "log_events")).select("host").distinct().count()
    assert all(r["share"] == 1 for r in first) and sum(r["visitors"] for r in first) == hosts
