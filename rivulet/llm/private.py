"""Detection and removal of personal data, with DataFrame functions only.

Strict formats give spans that always count.  Looser generators propose further
candidates, which may overlap.  Boosted trees learn from labelled sentences which
formats and contexts mean personal data, and a threshold set on other labelled
sentences selects the candidates that are added.  All features are yes-or-no, so the
trees are evaluated once for every combination and a candidate only looks up its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.boosting import boosted_scores, calibrated_threshold
from rivulet.llm.private_examples import examples
from rivulet.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Possessive and guarded forms, so that no text makes the search go back over what it has read.
STRICT = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    r"\+[0-9][ ().0-9-]+[0-9]",
)
LOOSE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?+(?:@|[\[(]at[\])]) ?+| at )[A-Za-z0-9-]++(?:(?:\.| ?+[\[(]dot[\])] ?+| dot )[A-Za-z0-9-]++)*+",
    r"(?<![0-9])[0-9]++[.,][0-9]++[.,][0-9]++[.,][0-9]++",
    r"(?<![0-9])[0-9](?:[ ./-]{0,2}[0-9]){11,}+",
    r"[+(]?[0-9](?:[ ()./-]{0,3}[0-9]){6,}+\)?",
)
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"
#: Whole words that announce personal data, by kind, in the languages of the corpus.
CONTEXT = tuple(
    rf"(?i)(?<![\p{{L}}0-9])(?:{words})(?![\p{{L}}0-9])[^\n]*$"
    for words in (
        "e-?mail|mail|contact|kontakt|correo|courriel|write to|ask",
        "ip|host|server|address|addr|gateway|ping",
        "card|visa|mastercard|karte|kreditkarte|carte|tarjeta|paid by|charge",
        "phone|telephone|telefon|tel[eé]fono|t[eé]l[eé]phone|t[eé]l|fax|call|ring|dial|text me|mobile?|m[oó]vil|cell|handy",
    )
)
#: How telephone and card numbers are grouped.
GROUPED = r"^(?:[+]?[0-9]{1,4}[ ./-])?(?:\(0?[0-9]{2,4}\)|[0-9]{2,4})[ ./-]{1,2}[0-9]{3,4}[ ./-]{1,2}(?:[0-9]{4}|[0-9]{2} [0-9]{2})$|^\(0[0-9]{2,4}\) ?[0-9]{5,8}$|^0[0-9]{1,4}[/ -][0-9]{6,8}$|^[0-9]{4}(?:[ ./-]{1,2}[0-9]{4}){3}$"
#: Amounts, ranges of years, dates and book numbers.
OTHERWISE = r"^[0-9]{1,3}(?:[ .,][0-9]{3})+$|^[0-9]*000$|^\(?(?:1[0-9]|20)[0-9]{2}[ ./-]+[0-9]{2,4}(?![0-9])|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:1[0-9]|20)[0-9]{2}|^97[89]"
FEATURES = 10
FOUND = "array<struct<kind:int,start:int,end:int,hit:string,before:string>>"
PLACED = "array<struct<pairs:array<struct<gap:string,hit:string>>,at:int>>"
BLOCK = 128


def found(text: Column, pattern: str, kind: int) -> Column:
    """All matches of a pattern, with their places in characters and up to 24 characters before them.

    Places are running sums.  These are taken within blocks of matches and then over
    the blocks, because adding to an array copies it.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def running(items: Column, start: Column, length: Callable, made: Callable, kind: str) -> Column:
        """What ``made`` gives for each item and the sum of the lengths before it."""
        def add(so_far: Column, item: Column) -> Column:
            out = F.concat(so_far["out"], F.array(made(item, so_far["at"])))
            return F.struct((so_far["at"] + length(item)).alias("at"), out.alias("out"))

        return F.aggregate(items, F.struct(start.alias("at"), F.array().cast(kind).alias("out")), add, lambda x: x["out"])

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        return F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(pair["hit"])).alias("end"),
            pair["hit"].alias("hit"), F.right(pair["gap"], F.lit(24)).alias("before"),
        )

    def size(pair: Column) -> Column:
        return F.length(pair["gap"]) + F.length(pair["hit"])

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    starts = F.sequence(F.lit(1), F.greatest(F.size(hits), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda i: F.slice(pairs, i, F.lit(BLOCK)))
    sized = F.transform(blocks, lambda b: F.struct(b.alias("pairs"), F.aggregate(b, F.lit(0), lambda n, p: n + size(p)).alias("size")))
    placed = running(sized, F.lit(0), lambda b: b["size"], lambda b, at: F.struct(b["pairs"].alias("pairs"), at.alias("at")), PLACED)
    spans = F.flatten(F.transform(placed, lambda b: running(b["pairs"], b["at"], size, span, FOUND)))
    return F.when(F.size(hits) > 0, spans).otherwise(F.array().cast(FOUND))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]++", "")


def strict_spans(text: Column) -> Column:
    """Spans of the strict formats: sorted (kind, start, end, hit, before)."""
    none = F.array().cast(FOUND)

    def long_enough(x: Column, least: int, most: int) -> Column:
        return F.length(digits(x["hit"])).between(least, most)

    email = F.when(text.contains("@"), found(text, STRICT[0], 0)).otherwise(none)
    numbers = F.concat(
        F.filter(found(text, STRICT[1], 1), lambda x: x["hit"].rlike(IP_PARTS)),
        F.filter(found(text, STRICT[2], 2), lambda x: long_enough(x, 13, 19) & F.call_function("luhn_check", digits(x["hit"]))),
        F.filter(found(text, STRICT[3], 3), lambda x: long_enough(x, 9, 15)),
    )
    return F.concat(email, F.when(text.rlike("[0-9][^\\n]{4}"), numbers).otherwise(none))


def candidate_spans(text: Column) -> Column:
    """What the looser formats propose."""
    none = F.array().cast(FOUND)
    email = F.when(text.rlike(r"@|[\[(]at[\])]| at [A-Za-z0-9-]+ dot "), found(text, LOOSE[0], 0)).otherwise(none)
    numbers = F.concat(*[found(text, LOOSE[k], k) for k in (1, 2, 3)])
    return F.concat(email, F.when(text.rlike("[0-9][^\\n]{4}"), numbers).otherwise(none))


def plausible(span: Column) -> Column:
    """Whether a candidate can be what its kind says, however it is written."""
    hit, number = span["hit"], digits(span["hit"])
    return (
        F.when(span["kind"] == 0, hit.rlike(r"(?:@|[\[(]at[\])]).*(?:\.|dot[\])]? ?)[A-Za-z]{2,}$| at .* dot (?:com|org|net|edu|gov|info|io|co|uk|eu|de|fr|es|pt)$"))
        .when(span["kind"] == 1, F.translate(hit, ",", ".").rlike(IP_PARTS))
        .when(span["kind"] == 2, F.length(number).between(13, 19) & F.call_function("luhn_check", number))
        .otherwise(F.length(number).between(7, 15))
    )


def feature_code(span: Column) -> Column:
    """The yes-or-no features of a candidate, as bits of one number."""
    hit, count = span["hit"], F.length(digits(span["hit"]))
    announced = F.lit(False)
    for kind, words in enumerate(CONTEXT):
        announced = F.when(span["kind"] == kind, span["before"].rlike(words)).otherwise(announced)
    bits = [
        span["kind"] % 2 == 1,
        span["kind"] >= 2,
        plausible(span),
        announced,
        hit.rlike(GROUPED),
        hit.rlike(OTHERWISE),
        hit.rlike(r"^[+(]?0"),
        count >= 9,
        hit.rlike("[^0-9]"),
        span["before"].rlike(r"[\p{L}0-9]$|[0-9][.,/-]$"),
    ]
    return sum((F.when(b, F.lit(1 << i)).otherwise(F.lit(0)) for i, b in enumerate(bits)), F.lit(0))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def example_counts(spark: SparkSession, part: str) -> tuple[np.ndarray, np.ndarray]:
    """Right and all candidates of each feature code in one part of the labelled sentences."""
    rows = [(text, KINDS.index(kind) if kind else -1) for text, kind in examples(part)]
    table = spark.createDataFrame(rows, "text string, kind int").coalesce(1)
    found = table.select("kind", F.explode(candidate_spans(F.col("text"))).alias("c"))
    right, known = np.zeros(1 << FEATURES), np.zeros(1 << FEATURES)
    for r in found.select(feature_code(F.col("c")).alias("code"), (F.col("c.kind") == F.col("kind")).alias("right")).collect():
        known[r["code"]] += 1
        right[r["code"]] += r["right"]
    return right, known


def learn_candidates(spark: SparkSession, precision: float = 0.95) -> list[int]:
    """Feature codes of the candidates to add to the strict spans.

    Trees are trained on one part of the labelled sentences.  The threshold is the
    lowest at which the wanted share of another part's accepted candidates is right.
    """
    bits = np.arange(1 << FEATURES)[:, None] >> np.arange(FEATURES) & 1
    score = boosted_scores(bits, *example_counts(spark, "training"))
    return [int(c) for c in np.flatnonzero(score >= calibrated_threshold(score, *example_counts(spark, "calibration"), precision))]


def with_spans(docs: DataFrame, codes: list[int]) -> DataFrame:
    """Add strict_spans and spans: arrays of (kind, start, end), sorted; places count characters from 0.

    ``spans`` has the strict spans and the selected candidates that overlap none of
    them.  Null texts have no spans.  Other columns are kept.
    """
    def places(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda x: F.struct(x["kind"], x["start"], x["end"])))

    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.withColumn("strict_spans", places(strict_spans(text)))
    if not codes:
        return docs.withColumn("spans", F.col("strict_spans"))
    accepted = F.array(*[F.lit(c) for c in codes])
    added = F.filter(
        candidate_spans(text), lambda x: F.array_contains(accepted, feature_code(x)) & ~overlaps(x, F.col("strict_spans"))
    )
    return docs.withColumn("spans", F.array_sort(F.concat("strict_spans", places(added))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names the kind."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cut(so_far: Column, s: Column) -> Column:
        new = s["start"] >= so_far["at"]
        kept = F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"])
        out = F.when(new, F.concat(so_far["out"], kept, F.element_at(names, s["kind"] + 1))).otherwise(so_far["out"])
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), out.alias("out"))

    rest = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(by_start, rest, cut, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    one = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(one, ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find e-mail addresses, IP addresses, payment cards and phone numbers in all documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = with_spans(docs, learn_candidates(spark))
    kinds = F.col("strict_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return marked.select("doc_id", *counts, F.sha2(listed(F.col("strict_spans")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
