"""Importance resampling against a plain version, on small made-up texts with odd ones."""

import hashlib
import math
import re
import zlib
from collections import Counter

from rivulet.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \t\n", "Ä-ö ÄÖ x_y  　z", "the " * 70_000, "é" * 30_000]


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, longest, buckets, least_words, seed):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    source, wanted = (Counter(bucket(f) for t in texts for f in features(t, longest)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = source.total() + buckets, wanted.total() + buckets
    rows = {}
    for doc_id, text in docs:
        words, found = features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= least_words]
    able = sorted((-score, doc_id) for doc_id, (_, _, score, enough) in rows.items() if enough)
    ranks = {doc_id: i + 1 for i, (_, doc_id) in enumerate(able[: len(able) * percent // 100])}
    return {(doc_id, *row[:3], ranks.get(doc_id)) for doc_id, row in rows.items()}


def test_draw_matches_a_plain_version(spark):
    texts = [" ".join(f"Word{(i * j) % 23}," for j in range(i % 40)) for i in range(120)] + ODD
    docs = list(enumerate(texts))
    target = ["word1 word2 word3", None, "WORD5 word5 Äö"]
    table = spark.createDataFrame([(i, t, 1.5, 7) for i, t in docs], "doc_id long, text string, score double, rank int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent in ((1, 10), (3, 50)):
        got = resampling.resample(table, wanted, percent, longest, buckets=64, least_words=5, seed=3).collect()
        assert {tuple(r) for r in got} == expected(docs, target, percent, longest, 64, 5, 3)
        assert len(got) == len(docs)


def test_repeated_rows_and_null_ids_get_ranks_of_their_own(spark):
    table = spark.createDataFrame([(1, "a b c")] * 30 + [(None, "a b d")] * 30, "doc_id long, text string")
    got = resampling.resample(table, table.select("text"), percent=50, least_words=3).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 31))
    assert len(got) == 60


def test_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampling.resample(table.where("false"), table).count() == 0
    assert resampling.resample(table, table.where("false")).collect()[0]["n_features"] == 3


def test_column_wise_checksums_match_the_plain_ones():
    words = [b"", b"a", b"ab", "äöü".encode(), b"x" * 999, *(str(i).encode() for i in range(500))]
    assert resampling.crc_buckets(words * 2, 10_007) == {w: zlib.crc32(w) % 10_007 for w in words}
