"""Column functions: splitting, stripping, decoding, number formatting and epoch windows."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions.text import decode_utf8, shortest_decimal, split_keep_inner, status_value, strip_controls
from rivulet.functions.timecols import batch_key, epoch_window_end, key_millis, key_time, micros_day, millis_day


def jvm_split(s: str, sep: str) -> list[str]:
    """Java's String.split on a literal one-character separator: trailing empty fields dropped."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def all_strings(alphabet, max_len):
    out = [""]
    frontier = [""]
    for _ in range(max_len):
        frontier = [p + a for p in frontier for a in alphabet]
        out += frontier
    return out


def test_split_matches_jvm_split_on_every_short_string(spark):
    cases = all_strings(["a", " ", "\t", ","], 4)
    df = spark.createDataFrame([(s,) for s in cases], "s string")
    got = df.select("s", split_keep_inner("s", " ").alias("sp"), split_keep_inner("s", ",").alias("cp")).collect()
    for r in got:
        assert r["sp"] == jvm_split(r["s"], " "), r["s"]
        assert r["cp"] == jvm_split(r["s"], ","), r["s"]


def test_split_null_is_null(spark):
    assert spark.createDataFrame([(None,)], "s string").select(split_keep_inner("s", " ")).first()[0] is None


def test_strip_controls_removes_tabs_and_cr_but_not_inner(spark):
    df = spark.createDataFrame([(" \t1 2\t3\r ",), ("\x00x\x1f",), ("",)], "s string")
    assert [r[0] for r in df.select(strip_controls("s")).collect()] == ["1 2\t3", "x", ""]


def test_decode_replaces_each_maximal_ill_formed_subsequence(spark):
    # Deliberately broken UTF-8, made up for the test.
    raw = [b"a\xffb", b"\xe2\x82", b"\xf0\x9f\x98x", b"\xed\xa0\x80", b"caf\xc3\xa9", b"", b"\xff\xfe"]
    df = spark.createDataFrame([(bytearray(r),) for r in raw], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got == [r.decode("utf-8", "replace") for r in raw]


def test_status_value_accepts_sign_and_digits_in_int_range(spark):
    toks = ["200", "+5", "-7", "0200", "2147483647", "2147483648", " 5", "5 ", "x3", "", "-", "\t200", "١٢"]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    got = [r[0] for r in df.select(status_value("t")).collect()]
    assert got == [200, 5, -7, 200, 2147483647, None, None, None, None, None, None, None, None]


def test_shortest_decimal_reads_back_and_is_shortest(spark):
    vals = [0.6916340334638661, 1.0, 0.75, 0.8386689132266217, 0.6, 2 / 3, 0.1 + 0.2, 123.5]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v double").select(shortest_decimal("v")).collect()]
    assert got == [repr(v) for v in vals]


def test_windows_and_keys(spark):
    ts = dt.datetime(2026, 1, 5, 0, 0, 3, 999999)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(
        epoch_window_end("t", "4 seconds").alias("e4"),
        batch_key("t", "4 seconds").alias("k"),
        epoch_window_end("t", "1 hour").alias("h"),
        micros_day("t").alias("d"),
    ).first()
    assert r["e4"] == dt.datetime(2026, 1, 5, 0, 0, 4)
    assert r["k"] == "1767571204000 ms"
    assert r["h"] == dt.datetime(2026, 1, 5, 1, 0)
    assert r["d"] == dt.date(2026, 1, 5)


def test_key_forms(spark):
    keys = ["1767571200000 ms", "17", "1767571200000ms", " 1 ms", "99999999999999999999 ms", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select(key_millis("k").alias("ms"), key_time("k").alias("t"), millis_day(key_millis("k")).alias("d")).collect()
    assert [r["ms"] for r in got] == [1767571200000, None, None, None, None, None]
    assert got[0]["t"] == dt.datetime(2026, 1, 5)
    assert got[0]["d"] == dt.date(2026, 1, 5)
    assert all(r["t"] is None for r in got[1:])


def test_window_end_in_a_non_utc_session_is_unchanged(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP '2026-01-05 23:30:00 UTC' AS t")
        r = df.select(F.unix_micros(epoch_window_end("t", "1 day")).alias("e"), micros_day("t").alias("d")).first()
        assert r["e"] == int(dt.datetime(2026, 1, 6, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert r["d"] == dt.date(2026, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

