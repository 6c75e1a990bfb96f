"""Operators on small hand-built rows, including odd ones, checked against brute-force Python."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.operators import baskets as B
from rivulet.operators import itemsets
from rivulet.operators import logs as L
from rivulet.operators import words as W
from rivulet.operators.windows import sliding_counts

T0 = dt.datetime(2026, 1, 5)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def roster_df(spark, lines):
    data = [("f.csv", i + 1, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "source_file string, line_no int, arrived_at timestamp, line string")


def summaries_df(spark, data):
    return spark.createDataFrame(data, "teamId string, numRows bigint, key string")


def events_df(spark, bodies, start=T0):
    data = [("f1", start + dt.timedelta(seconds=i), bytearray(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, "feed string, received_at timestamp, body binary")


def test_access_log_parsing(spark):
    # Made-up log lines, some deliberately malformed or with invalid bytes.
    bodies = [
        b'h1 - - [01/Jan/2024:00:00:00 +0000] "GET /a HTTP/1.0" 200 512',
        b'h2 - - [01/Jan/2024:00:00:01 +0000] "GET /b HTTP/1.0" 404 -',
        b"200 5",
        b"h3 x - 5",
        b"h3 x 3000000000 5",
        b"no-blank,in,this,line",
        b"",
        b"a\xffb 7 8",
        b" 301 x",
        b'h4 - - [01/Jan/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 5 "ref" "agent"',
        b"h5\t200 1",
    ]
    df = events_df(spark, bodies)
    good = [(r["referer"], r["responseCode"]) for r in L.access_log_records(df).orderBy("received_at").collect()]
    assert good == [("h1", 200), ("h2", 404), ("200", 200), ("a�b", 7), ("", 301)]
    bad = [r["reason"] for r in L.malformed_events(df).orderBy("received_at").collect()]
    assert bad == ["bad_status", "bad_status", "one_token", "one_token", "bad_status", "bad_status"]


def test_log_time_and_delay(spark):
    # Made-up log lines with valid, miscased and impossible dates.
    bodies = [
        b'h1 - - [05/Jan/2026:01:00:00 +0100] "GET / HTTP/1.1" 200 1',
        b'h1 - - [05/Jan/2026:00:00:30 -0000] "GET / HTTP/1.1" 200 1',
        b'h2 - - [05/jan/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
        b'h2 - - [31/Feb/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1',
        b"h3 200 1",
    ]
    df = events_df(spark, bodies, start=T0 + dt.timedelta(seconds=100))
    recs = L.with_log_time(L.access_log_records(df, with_tokens=True))
    times = [r["log_time"] for r in recs.orderBy("received_at").collect()]
    assert times == [T0, T0 + dt.timedelta(seconds=30), None, None, None]
    d = L.delivery_delay(recs).first()
    assert (d["events"], d["late"], d["unparsed"]) == (2, 2, 3)
    assert d["max_delay_seconds"] == pytest.approx(100.0)


def brute_sessions(points, gap_s):
    out = []
    by = defaultdict(list)
    for k, t in points:
        by[k].append(t)
    for k, ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if (t - prev).total_seconds() > gap_s:
                out.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force_across_slices(spark):
    rnd = random.Random(3)
    points = []
    for key, n in (("hot", 400), ("a", 30), ("b", 1)):
        t = T0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([0, 5, 60, 600, 1799, 1800, 1801, 3600, 7200]))
            points.append((key, t))
    points += points[:10]
    df = spark.createDataFrame(points, "k string, t timestamp")
    for chunk in ("7 minutes", "1 hour", "1 day"):
        got = rows(L.sessions(df, "k", "t", gap="30 minutes", chunk=chunk), "k", "session_start", "session_end", "requests")
        assert got == brute_sessions(points, 1800), chunk


def test_sliding_counts_across_blocks(spark):
    """Counts equal those of each row's own windows, and windows are made after the last shuffle."""
    hour = 3600
    rows = [(w, T0 + dt.timedelta(seconds=s)) for w, s in [("a", 0), ("a", 1), ("a", 59), ("b", hour - 1), ("b", hour + 239), ("b", hour + 241), ("b", 9 * hour), (None, 3)]]
    counts = sliding_counts(spark.createDataFrame(rows, "word string, t timestamp"), "t", ["word"], "60 seconds", "2 seconds")
    wanted = {}
    for word, t in rows:
        first = int((t - T0).total_seconds()) // 2 * 2 + 2
        for end in range(first, first + 60, 2):
            wanted[word, end] = wanted.get((word, end), 0) + 1
    got = [((r["word"], int((r["window_end"] - T0).total_seconds())), r["n"]) for r in counts.collect()]
    assert len(got) == len(wanted) and dict(got) == wanted
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")


def test_sliding_counts_fixture(spark):
    df = spark.createDataFrame([("a", T0 + dt.timedelta(seconds=1)), ("a", T0 + dt.timedelta(seconds=3))], "word string, t timestamp")
    got = {(r["window_end"] - T0).total_seconds(): r["n"] for r in sliding_counts(df, "t", ["word"], "60 seconds", "2 seconds").collect()}
    assert got[2] == 1 and got[62] == 1 and all(got[s] == 2 for s in range(4, 61, 2)) and len(got) == 31


def test_word_split_fixture(spark):
    lines = ["a b a", " a", "", "a  b ", "A a,", "  "]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    assert dict(rows(W.word_counts(W.words(df)), "word", "n")) == {"a": 4, "b": 2, "": 3, "A": 1, "a,": 1}


def brute_lateness(recs):
    out = {}
    by = defaultdict(list)
    for topic, part, off, ts in set(recs):
        by[(topic, part)].append((off, ts))
    for (topic, _), items in by.items():
        items.sort()
        best = None
        for off, ts in items:
            late = max(((best - ts).total_seconds() if best else 0.0), 0.0)
            stats = out.setdefault(topic, [0, 0, 0, 0.0])
            stats[0] += 1
            stats[1] += late > 0
            stats[2] += late > 60
            stats[3] = max(stats[3], late)
            best = ts if best is None else max(best, ts)
    return {k: tuple(v) for k, v in out.items()}


def test_lateness_profile_matches_brute_force_across_blocks(spark):
    rnd = random.Random(5)
    recs = []
    for part in range(3):
        t = T0
        for off in range(0, 500, rnd.choice([1, 2])):
            t += dt.timedelta(seconds=rnd.randint(0, 30))
            ts = t - dt.timedelta(seconds=rnd.choice([0] * 9 + [90, 3000]))
            recs.append(("t1" if part < 2 else "t2", part, off, ts))
    recs += recs[:20]
    df = spark.createDataFrame([(None, b"x", *r[:3], r[3], 0) for r in recs],
                               "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    want = brute_lateness(recs)
    for block in (7, 64, 1 << 20):
        got = {r["topic"]: (r["records"], r["late_records"], r["late_over_1m"], r["max_lateness_seconds"])
               for r in W.lateness_profile(df, chunk_offsets=block).collect()}
        assert got == want, block


def basket_df(spark, baskets):
    return spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "line_no bigint, items array<string>")


def brute_itemsets(baskets, min_support):
    n = len(baskets)
    need = -(-min_support * n // 1)
    counts = Counter()
    for b in baskets:
        s = sorted(set(b))
        for k in range(1, len(s) + 1):
            for c in itertools.combinations(s, k):
                counts[c] += 1
    return {c: f for c, f in counts.items() if f >= need}


def test_basket_parsing(spark):
    lines = [" 1 2 3 ", "1 1 2", "", "007 7", "\t5  6\r", "8\t9 8"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    got = [r["items"] for r in B.parse_baskets(df).orderBy("line_no").collect()]
    assert got == [["1", "2", "3"], ["1", "2"], [""], ["007", "7"], ["5", "", "6"], ["8\t9", "8"]]


def test_mining_matches_brute_force(spark):
    rnd = random.Random(11)
    items = [str(i) for i in range(12)]
    baskets = []
    for _ in range(300):
        b = set(rnd.sample(items, rnd.randint(0, 5)))
        if rnd.random() < 0.3:
            b |= {"1", "2", "3"}
        baskets.append(sorted(b) if b else [""])
    df = basket_df(spark, baskets)
    m = B.Mined(df, min_support=0.05, min_confidence=0.6)
    want = brute_itemsets(baskets, 0.05)
    got = {tuple(r["items"]): r["freq"] for r in m.itemsets().collect()}
    assert got == want
    rules = {(tuple(r["antecedent"]), r["consequent"][0]): r for r in m.rules().collect()}
    expect = {}
    for s, f in want.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = f / want[x]
            if conf >= 0.6:
                expect[(x, y)] = conf
    assert set(rules) == set(expect)
    for k, conf in expect.items():
        assert rules[k]["confidence"] == pytest.approx(conf)
        assert rules[k]["lift"] == pytest.approx(conf / (want[(k[1],)] / len(baskets)))
    sets = m.itemsets()
    maximal = {tuple(r["items"]) for r in B.maximal_itemsets(sets).collect()}
    closed = {tuple(r["items"]) for r in B.closed_itemsets(sets).collect()}
    for s in want:
        supers = [t for t in want if len(t) > len(s) and set(s) < set(t)]
        assert (s in maximal) == (not supers)
        assert (s in closed) == all(want[t] != want[s] for t in supers)
    recs = {r["line_no"]: r["prediction"] for r in B.recommendations(df, m.rules(), B.item_support(df)).collect()}
    for i, b in enumerate(baskets):
        pred = sorted({y for (x, y) in expect if set(x) <= set(b) and y not in b})
        assert recs[i] == pred
    report = {r["line"] for r in B.report_lines(sets, m.rules()).collect()}
    assert any(line.endswith(f"], {want[('1', '2')]}") and line.startswith("[1,2]") for line in report)


def test_mining_in_blocks_counts_sets_that_few_blocks_hold_often(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "BLOCK", 100)
    rnd = random.Random(3)
    draw = lambda: sorted({i for i, p in zip("abcdefgh", (0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.2, 0.1)) if rnd.random() < p}) or [""]
    baskets = [draw() for _ in range(6000)]
    m = B.Mined(basket_df(spark, baskets), min_support=0.05, min_confidence=0.5)
    assert m.n // itemsets.block_baskets(0.05) == 4
    want = brute_itemsets(baskets, 0.05)
    assert {tuple(r["items"]): r["freq"] for r in m.itemsets().collect()} == want
    by_trees = B.Mined(basket_df(spark, baskets), min_support=0.05, min_confidence=0.5, bitmap_bytes=0)
    assert rows(m.itemsets(), "items", "freq") == rows(by_trees.itemsets(), "items", "freq")


def test_sets_missing_in_a_block_are_counted_there():
    bits = [np.packbits(np.array(b * 16, dtype=bool)).tobytes() for b in ([1, 1, 0, 1], [0, 1, 0, 1])]
    singles = pa.table({"block": [0, 0], "items": [["a"], ["b"]], "bits": bits})
    got = itemsets.counted_in_block(pa.table({"block": [0, 0], "items": [["a", "b"], ["a"]]}), singles)
    assert got.to_pydict() == {"items": [["a", "b"], ["a"]], "n": [32, 48]}


def test_golden_fixture(spark):
    # Basket counts for items 38, 39, 41 and 48, derived by inclusion-exclusion from a published mining result.
    copies = {(): 19669, ("38",): 2946, ("39",): 14302, ("41",): 1416, ("48",): 9882, ("38", "39"): 3183,
              ("38", "41"): 463, ("38", "48"): 1459, ("39", "41"): 2988, ("39", "48"): 17665, ("41", "48"): 1269,
              ("38", "39", "41"): 1060, ("38", "39", "48"): 4111, ("38", "41", "48"): 383, ("39", "41", "48"): 5375,
              ("38", "39", "41", "48"): 1991}
    groups = spark.createDataFrame([(list(k), n) for k, n in copies.items()], "items array<string>, n int")
    baskets = groups.select("items", F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("_")).select("items")
    m = B.Mined(baskets)
    freq = {tuple(r["items"]): r["freq"] for r in m.itemsets().collect()}
    assert len(freq) == 15 and freq[("39", "48")] == 29142 and freq[("38", "39", "41", "48")] == 1991
    rules = {(tuple(r["antecedent"]), r["consequent"][0]): r["confidence"] for r in m.rules().collect()}
    assert len(rules) == 11
    assert rules[(("48",), "39")] == 0.6916340334638661
    assert rules[(("38", "41", "48"), "39")] == 0.8386689132266217


def test_pair_clusters_match_brute_force(spark):
    pairs = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "g"), ("g", "h"), ("h", "i"), ("i", "j")]
    sets = spark.createDataFrame([(sorted(p), 5) for p in pairs] + [(["z"], 9)], "items array<string>, freq bigint")
    got = rows(B.pair_clusters(sets), "item", "cluster", "cluster_size")
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 2), ("e", "d", 2),
                   ("f", "f", 5), ("g", "f", 5), ("h", "f", 5), ("i", "f", 5), ("j", "f", 5)]


def test_sampled_itemsets_bounds(spark):
    rnd = random.Random(2)
    baskets = [sorted(set(rnd.sample("abcdefgh", rnd.randint(1, 4)))) for _ in range(2000)]
    df = basket_df(spark, baskets)
    est = {tuple(r["items"]): r["support_estimate"] for r in B.sampled_itemsets(df, 0.1, 0.02).collect()}
    truth = {k: v / len(baskets) for k, v in brute_itemsets(baskets, 0.0001).items()}
    for s, sup in truth.items():
        if sup >= 0.1:
            assert s in est
    for s, e in est.items():
        assert truth[s] >= 0.08 and abs(e - truth[s]) <= 0.02


def test_itemsets_of_a_sample_smaller_than_the_table(spark):
    codes = F.array(*[F.when(F.col("id") % m == 0, F.lit(str(m))).otherwise(F.lit("x")) for m in (2, 3, 7)])
    df = spark.range(60_000).select(F.array_distinct(codes).alias("items")).cache()
    needed = B.sample_size(B.d_index(df), 0.02, 0.01)
    assert needed + 6 * needed**0.5 < 30_000
    est = {tuple(r["items"]): r["support_estimate"] for r in B.sampled_itemsets(df, 0.1, 0.04).collect()}
    truth = {("2",): 1 / 2, ("3",): 1 / 3, ("7",): 1 / 7, ("2", "3"): 1 / 6, ("x",): 41 / 42}
    assert all(abs(est[s] - support) <= 0.04 for s, support in truth.items())
    assert est[("2",)] != 0.5


def test_recommendations_with_and_without_broadcast(spark):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, ["a", "b", "c"]), (4, ["z"]), (5, [])], "line_no bigint, items array<string>")
    rules = spark.createDataFrame([(["a"], ["b"]), (["a", "b"], ["c"])], "antecedent array<string>, consequent array<string>")
    for limit in (32 << 20, 0):
        got = B.recommendations(baskets, rules, B.item_support(baskets), broadcast_bytes=limit)
        assert {r["line_no"]: r["prediction"] for r in got.collect()} == {1: ["c"], 2: ["b"], 3: [], 4: [], 5: []}
    none = B.recommendations(baskets, rules.limit(0), B.item_support(baskets))
    assert [r["prediction"] for r in none.collect()] == [[]] * 5


@pytest.mark.parametrize("broadcast_bytes", [0, 32 << 20])
def test_rules_on_held_out_baskets_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(5)
    draw = lambda: [i for i, p in zip("abcdef", (0.9, 0.6, 0.5, 0.3, 0.2, 0.1)) if rng.random() < p] or [""]
    mined_from, held_out = [draw() + ["z"] for _ in range(200)], [draw() for _ in range(60)] + [["a", "b"]] * 5
    m = B.Mined(basket_df(spark, mined_from), 0.05, 0.5)
    got = B.tested_rules(basket_df(spark, held_out), m.rules(), m.item_counts(), broadcast_bytes).collect()
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"] for r in m.rules().collect()}
    assert len(got) == len(rules)
    for r in got:
        x, y = set(r["antecedent"]), r["consequent"]
        matching = [b for b in held_out if x <= set(b)]
        hits = sum(y[0] in b for b in matching)
        assert r["confidence"] == rules[tuple(r["antecedent"]), tuple(y)]
        assert (r["test_baskets"], r["test_hits"]) == (len(matching), hits)
        assert r["test_confidence"] == (hits / len(matching) if matching else None)
    assert any(r["test_baskets"] == 0 for r in got) and any(r["test_hits"] for r in got)


def test_heavy_hitters_and_approx_distinct(spark):
    data = [("d1", "hot")] * 500 + [("d1", f"w{i}") for i in range(300)] + [("d1", "mid")] * 5
    df = spark.createDataFrame(data, "g string, item string")
    got = rows(L.heavy_hitters(df, "g", "item", 0.01, "c", "n"), "g", "item", "c", "n")
    assert got == [("d1", "hot", 500, 805)]
    words_rows = spark.createDataFrame([(T0 + dt.timedelta(minutes=i % 60), f"w{i % 5000}") for i in range(20000)],
                                       "timestamp timestamp, word string")
    approx = words_rows.groupBy(F.lit(1)).agg(F.approx_count_distinct("word", 0.01).alias("e")).first()["e"]
    assert abs(approx - 5000) <= max(2, 0.05 * 5000)


def test_clusters_settle_on_long_chains(spark):
    from rivulet.operators.baskets import pair_clusters

    chain = spark.createDataFrame([([i, i + 1],) for i in range(70)], "items array<int>")
    rows = pair_clusters(chain).collect()
    assert {r["cluster"] for r in rows} == {0} and len(rows) == 71


def test_patterns_cover_the_whole_text(spark):
    from rivulet.functions.text import status_value
    from rivulet.functions.timecols import key_millis

    df = spark.createDataFrame([("200",), ("200\n",), ("200\r",), ("17 ms",), ("17 ms\n",)], "v string")
    got = df.select(status_value("v").alias("status"), key_millis("v").alias("ms")).collect()
    assert [tuple(r) for r in got] == [(200, None), (None, None), (None, None), (None, 17), (None, None)]
