"""Operators on texts and pages, against brute force, on small made-up rows with odd ones."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import bytegru, fingerprints, languages, pages, private, repeats

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(0)
    some = [" ".join(rng.choice(WORDS, 60)) for _ in range(12)]
    shared = " ".join(rng.choice(WORDS, 12))
    return [*some, some[0], some[1] + " more", shared + " x", "y " + shared, "a " * 40, None, "", " \n", "one", "É " * 3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def check_repeats(docs, texts):
    words = {i: (t or "").split() for i, t in enumerate(texts)}
    seen = Counter(tuple(w[i:i + 10]) for w in words.values() for i in range(len(w) - 9))
    got = {r["doc_id"]: r["kept"] for r in repeats.without_repeats(docs, window=10).collect()}
    for doc, w in words.items():
        gone = {j for i in range(len(w) - 9) if seen[tuple(w[i:i + 10])] > 1 for j in range(i, i + 10)}
        assert got[doc] == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_repeats_match_brute_force(docs, texts):
    check_repeats(docs, texts)
    assert repeats.without_repeats(docs.where("false")).count() == 0


def test_a_thousand_copies_and_frequent_passages(spark, texts, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(14))
    many = [*texts, *[texts[0]] * 1000, *(f"x{i} {i} {passage} y{i} z{i}" for i in range(60)), passage + " " + texts[3], "b " * 400]
    table = spark.createDataFrame(list(enumerate(many)), "doc_id long, text string")
    for frequent in (500, 2):  # the second counts nearly all phrases in cells
        monkeypatch.setattr(repeats, "FREQUENT", frequent)
        check_repeats(table, many)


def test_masks_cover_all_pairs_within_the_radius():
    masks, rng = fingerprints.covering_masks(list(range(64)), 4), np.random.default_rng(1)
    for _ in range(2000):
        differing = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not m & differing for m in masks)


def test_near_copies_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 62, 12)
    marks = sorted({int(c) ^ sum(1 << int(b) for b in rng.choice(62, k)) for c in centres for k in range(9)})
    expected = {m: m for m in marks}
    for _ in marks:
        expected = {m: min(expected[o] for o in marks if (m ^ o).bit_count() <= 4) for m in marks}
    table = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    for large in (2048, 2):  # the second sends nearly all buckets through the second masks
        monkeypatch.setattr(fingerprints, "LARGE_BUCKET", large)
        found = fingerprints.component_of(fingerprints.links_within(table, 4))
        assert {m: m for m in marks} | dict(map(tuple, found.collect())) == expected


def test_fingerprints_of_odd_texts(docs):
    rows = {r["doc_id"]: r for r in fingerprints.near_copies(docs, shingle=4, radius=4).collect()}
    assert {rows[i]["fingerprint"] for i in (17, 18, 19)} == {0} and len(rows) == docs.count()
    assert rows[12]["component_id"] == rows[0]["component_id"]
    assert fingerprints.near_copies(docs.where("false"), 4, 4).count() == 0


def test_gradients_match_differences():
    w = {k: v.astype(float) for k, v in bytegru.fresh_weights(3, 4, np.random.default_rng(0)).items()}
    data, there = bytegru.padded([b"abc", b"hello", b"q"])
    label = np.array([0, 2, 1])
    gradient = bytegru.gradients(w, data, there, label)[1]
    for name, value in w.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), value.shape)
        kept, losses = value[at], []
        for step in (1e-2, -1e-2):
            value[at] = kept + step
            losses.append(bytegru.gradients(w, data, there, label)[0])
        value[at] = kept
        assert abs((losses[0] - losses[1]) / 2e-2 - gradient[name][at]) < 1e-3


def test_languages_of_held_out_documents(spark, sf001):
    rows = languages.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert rows.where("held_out and lang is not null").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark, docs):
    names, weights = languages.learn(docs.withColumn("lang", F.lit(None).cast("string")), F.col("lang"))
    assert names == [] and {r["lang_pred"] for r in languages.with_language(docs, names, weights).collect()} == {"und"}
    table = spark.createDataFrame([(1, "12 34"), (2, None), (3, "the " * 50)], "doc_id long, text string")
    names, weights = languages.learn(table.withColumn("lang", F.lit("en")), F.col("lang"))
    assert [r["lang_pred"] for r in languages.with_language(table, names, weights).orderBy("doc_id").collect()] == ["und", "und", "en"]


#: Made-up personal data and near misses.
PRIVATE = [
    ("a@b.co_x@y.z.w 1.2.3.4.5.6.7.8 1.1.1.256", "email:0:6,email:6:14,ip:15:22,ip:23:30"),
    ("4111 1111 1111 1111, 4111-1111-1111-1112", "card:0:19"),
    ("é+1 (017) 555-7713. +12345", "phone:1:18"),
    ("a" * 50_000 + "1." * 9, "ip:50000:50007,ip:50008:50015"),
    (None, ""),
    ("", ""),
]


def test_private_data_and_redaction(spark):
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PRIVATE)], "doc_id long, text string")
    marked = private.with_spans(table, [])
    rows = marked.select(private.listed(F.col("spans")), private.redacted(F.col("text"), F.col("spans"))).collect()
    assert [r[0] for r in rows] == [spans for _, spans in PRIVATE]
    assert rows[2][1] == "é[PHONE]. +12345" and rows[4][1] is None and rows[1][1].startswith("[CARD], 4111")


def test_near_copies_broadcast_no_fingerprints(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "f")], "doc_id long, text string")
    groups = fingerprints.near_copies(docs, shingle=4, radius=4)
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["doc_id"], r["component_id"]) for r in groups.collect()) == [(1, 1), (2, 1), (3, 3)]


def test_kept_documents_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "f")], "doc_id long, text string")
    kept = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_private_data_counts_by_kind(spark, scratch):
    # Made-up addresses and numbers.
    text = "a@b.example, c@d.example, e@f.example, 10.0.0.1, 10.0.0.2, 4111 1111 1111 1111, +49 30 1234567"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = private.document_private_data(spark, scratch).orderBy("doc_id").collect()
    assert [tuple(r[1:5]) for r in rows] == [(3, 2, 1, 1), (0, 0, 0, 0)]


def test_private_data_in_other_forms(spark):
    # Made-up personal data in forms that the strict patterns leave out, and harmless sentences.
    pairs = [
        ("Call +1 (555) 010-7713 or mail a@b.org", "Call [PHONE] or mail [EMAIL]"),
        ("ring me: 212-555-0147", "ring me: [PHONE]"),
        ("tim[at]example[dot]co", "[EMAIL]"),
        ("Phone: 0171 2345 678, mail kim [at] example.net now", "Phone: [PHONE], mail [EMAIL] now"),
        *((t, t) for t in (
            "hostile takeover worth 4500000000 dollars", "card catalogue entry 5551234", "made from 1995-2003 in two towns", "He called for 1200000 more votes",
            "a Telescope of 5551234567 parts", "order 2024 7654321, meet [at] noon",
        )),
    ]
    codes = private.learn_candidates(spark)
    marked = private.with_spans(spark.createDataFrame(pairs, "text string, wanted string"), codes)
    for row in marked.select("wanted", private.redacted(F.col("text"), F.col("spans")).alias("got")).collect():
        assert row["got"] == row["wanted"]
    right, known = private.example_counts(spark, "test")
    assert right[codes].sum() >= 0.95 * known[codes].sum() and right[codes].sum() > 0.9 * right.sum()


#: The strict formats as plain patterns, with the digits that a match may have.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", None),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", None),
    "card": (r"[0-9]([\x20-]?[0-9])+", (13, 19)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", (9, 15)),
}


def plain_spans(text):
    for kind, (pattern, digits) in PLAIN.items():
        for m in re.finditer(pattern, text):
            number = [int(c) for c in m[0] if c in "0123456789"]
            doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(number)))
            if digits and not digits[0] <= len(number) <= digits[1] or kind == "card" and doubled % 10:
                continue
            if kind != "ip" or all(int(part) <= 255 for part in m[0].split(".")):
                yield f"{kind}:{m.start()}:{m.end()}"


def test_strict_spans_match_plain_patterns(spark):
    rng = np.random.default_rng(7)
    parts = ["4111 1111 1111 1111", "1", "23", "0", "+1", " ", "-", ".", "(", ")", "a", "@b.c", "é", "10.0.0.1", "255", "+49 30 1234567", "4111111111111111"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 25))) for _ in range(3000)]
    texts.append(" ".join(str(10 ** (7 + i % 8) + i) for i in range(100_000)))  # takes seconds, because places are running sums
    rows = private.with_spans(spark.createDataFrame([(t,) for t in texts], "text string").repartition(8), [])
    for text, spans in rows.select("text", private.listed(F.col("strict_spans"))).collect():
        assert spans == ",".join(plain_spans(text))


def test_page_text_without_surroundings(spark, sf001):
    model = pages.learn(spark.read.parquet(f"{sf001}/pages.parquet"))
    long = "This sentence of the made-up article goes on for a while, so that it looks like running text. " * 2
    html = (
        f"<body><header>Site</header><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies. {long}</div><article><h1>Head &amp; line</h1>"
        f"<p>{long}<p>second\n part<br>goes on<div class=ad>Buy {long}</div><form>Name</form></article><section id=comments><p>{long}</section><script>x='</p>'</script>"
    )
    table = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<" * 500)], "page_id long, html string")
    got = [r["text"] for r in pages.extracted(table, model).orderBy("page_id").collect()]
    assert got[:3] == [f"Head & line\n\n{long.strip()}\n\nsecond part goes on", "", ""]


def test_formulas_and_deep_paragraphs_keep_their_text(spark, sf001):
    model = pages.learn(spark.read.parquet(f"{sf001}/pages.parquet"))
    long = "This sentence of the made-up article goes on for a while, so that it looks like running text. " * 2
    deep = "<b>" * 12 + "bold" + "</b>" * 12
    html = f"<body><article><p>{long} Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be a number.<p>{'<i>' * 12}{long}<p>{deep} end {long}</article></body>"
    got = pages.extracted(spark.createDataFrame([(1, html)], "page_id long, html string"), model).first()["text"]
    assert got == f"{long} Let x=2 be a number.\n\n{long.strip()}\n\nbold end {long.strip()}".replace("  ", " ")


def test_pages_match_their_articles(spark, sf001):
    rows = pages.page_texts(spark, sf001).join(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html"), "page_id").collect()
    for r in rows:
        article = re.sub(r"<[^>]*>", " ", r["html"].split("<article>")[1].split("</article>")[0])
        for entity, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
            article = article.replace(entity, sign)
        assert r["text"].split() == article.split()


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count() > 0
    assert corpus_pipeline.packed_batches(spark, docs, odd).count() == docs.count()


def test_pipeline_returns_the_documents_with_their_batches(spark, scratch):
    # Made-up documents; columns of the table keep their names and values.
    text = "the harbour was quiet and the boats came home before the storm had reached the coast "
    words = "the old miller walked down to town and sold his flour for silver coins while rain fell on every roof".split()
    rows = [(i, text * 3 + " ".join(words[i:] + words[:i]) * 3 + " mail me at jo@example.org", "en", "web", 0.5 * i, "own", i) for i in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, lang_pred string, batch int")
    table.write.parquet(f"{scratch}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == [*table.columns, "length", "bucket", "padded_length", "batch_", "batch_row"]
    for r in got.collect():
        assert (r["score"], r["lang_pred"], r["batch"]) == (0.5 * r["doc_id"], "own", r["doc_id"])
        assert r["text"].endswith("mail me at [EMAIL]") and r["length"] == len(r["text"].split()) + 1


def test_empty_tables_stay_empty(spark, scratch):
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    for empty in (corpus_pipeline.run, pages.page_texts, private.document_private_data, languages.document_languages):
        assert empty(spark, scratch).count() == 0
