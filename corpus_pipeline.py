"""From raw documents to packed training batches, stage by stage.

Every stage takes (spark, docs, folder) and returns a table.  Its result is written
to the shared checkpoint folder and read again as the next stage's documents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm import fingerprints, languages, mixing, packing, private
from rivulet.llm.common import stored, stored_alone
from rivulet.sources.tables import read_table

#: Documents whose best language has a lower mean probability are in none of the known languages.
LEAST_SCORE = 0.4


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language the model recognises; it learns from the lang column of the same table.

    Null texts, texts without a letter and texts that look like no known language go.
    """
    names, weights = languages.learn(docs, F.col("lang"))
    found = languages.with_language(docs.select("text", F.struct("*").alias("row")), names, weights)
    return found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Documents without an id are told apart by their text.  Rows that repeat an id are
    copies of each other.
    """
    number = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    groups = fingerprints.near_copies(docs.select(number.alias("doc_id"), "text"), shingle=4, radius=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first")).distinct()
    kept = docs.select(number.alias("number"), F.struct("*").alias("row")).join(first.hint("merge"), F.col("number") == F.col("first"))
    nth = F.row_number().over(Window.partitionBy("number").orderBy("number"))
    return kept.withColumn("nth", nth).where("nth = 1").select("row.*")


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, payment cards and phone numbers by their kind in brackets."""
    codes = private.learn_candidates(spark)
    marked = private.with_spans(docs.select("text", F.struct("*").alias("row")), codes)
    text = private.redacted(F.col("text"), F.col("spans"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    changed = F.when(F.size("spans") > 0, row).otherwise(F.col("row"))
    return marked.select(changed.alias("row")).select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and select documents so that every source comes near its target share of words."""
    plan = mixing.mix_plan(docs)
    mixed = mixing.mix_rows(docs.select("doc_id", "source", "text", F.struct("*").alias("row")), plan)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def packed_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in token-budget batches of similar lengths.

    Returns all columns of the documents and, for each row, its length, bucket,
    padded_length, batch and batch_row.  If the documents have a column of such a name,
    the new one ends in an underscore.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("nth"), F.struct("*").alias("row")), "rows-to-pack")
    places = packing.pack_rows(rows.select(F.col("nth").alias("doc_id"), "row.text"))
    names = {c: c + "_" * (c in docs.columns) for c in places.columns[1:]}
    return rows.join(places, F.col("nth") == F.col("doc_id")).select("row.*", *[F.col(c).alias(name) for c, name in names.items()])


STAGES = [
    ("language identification", known_languages),
    ("near copies", one_of_near_copies),
    ("private data", without_private_data),
    ("source mix", source_mix),
    ("packing", packed_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored_alone(spark, partial(stage, spark, docs, folder), name.replace(" ", "-"))
    return docs
