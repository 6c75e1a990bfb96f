"""Language identification with a bidirectional recurrent network over bytes.

The network reads one word at a time and gives every byte position a
probability for each language.  A document's probabilities are the mean over all of its
positions.  Since a word is labelled alike wherever it stands, each distinct word of a
batch is labelled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rivulet.llm import bytegru
from rivulet.sources.tables import read_table

UNKNOWN = "und"
#: Longer words are read in pieces of this many bytes.
PIECE = 24
#: Pieces that the network reads side by side.
SIDE_BY_SIDE = 4096
#: True at bytes that belong to a letter: A-Z, a-z and all bytes of non-ASCII characters.
LETTER_BYTES = np.array([i > 127 or chr(i).isalpha() for i in range(256)])


def word_votes(weights: bytegru.Weights, words: pa.Array) -> np.ndarray:
    """Sum of the position probabilities of each word, zero for words without a letter."""
    ends = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    raw = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)
    lengths = np.diff(ends)
    votes = np.zeros((len(words), len(weights["bias"])))
    letters = np.concatenate([[0], np.cumsum(LETTER_BYTES[raw])])
    spoken = np.flatnonzero(letters[ends[1:]] > letters[ends[:-1]])
    pieces = -(-lengths[spoken] // PIECE)
    word = np.repeat(spoken, pieces)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = ends[word] + nth * PIECE
    size = np.minimum(ends[word + 1] - start, PIECE)
    order = np.argsort(size, kind="stable")
    for at in range(0, len(order), SIDE_BY_SIDE):
        some = order[at : at + SIDE_BY_SIDE]
        steps = np.arange(size[some].max())[:, None]
        there = steps < size[some]
        data = raw[np.where(there, start[some] + steps, 0)]
        np.add.at(votes, word[some], bytegru.label_positions(weights, data, there.astype(np.float32)).sum(axis=0))
    return votes


def labelled_sample(docs: DataFrame, label: Column, per_label: int, longest: int) -> list:
    """About ``per_label`` texts of each label, evenly drawn by a hash of the row; longer ones give a piece of ``longest`` characters."""
    rows = docs.select("doc_id", "text", label.alias("label")).where("label is not null and text is not null")
    spare = F.greatest(F.length("text") - longest, F.lit(0))
    start = F.pmod(F.xxhash64(F.lit("piece"), F.col("doc_id")), (spare + 1).cast("long")).cast("int") + 1
    rows = rows.withColumn("text", F.substring("text", start, F.lit(longest)))
    counts = rows.groupBy("label").count().withColumnRenamed("label", "of")
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1 << 20)) * F.col("count") < F.lit(per_label << 20)
    return rows.join(F.broadcast(counts), F.col("label") == F.col("of")).where(drawn).select("text", "label").collect()


def learn(docs: DataFrame, label: Column, per_label: int = 300, longest: int = 4000, words: int = 60_000) -> tuple[list[str], bytegru.Weights | None]:
    """Languages and network weights, learnt from a bounded sample of labelled documents.

    The sample has about ``per_label`` texts for each language, or a piece of ``longest``
    characters from a place drawn in longer ones, and at most ``words`` of their words.  Without labelled words there
    is no network.
    """
    pairs = [(w, r["label"]) for r in labelled_sample(docs, label, per_label, longest) for w in r["text"].encode().split()]
    pairs = sorted((w[:PIECE], name) for w, name in pairs if LETTER_BYTES[np.frombuffer(w, dtype=np.uint8)].any())
    names = sorted({name for _, name in pairs})
    if not names:
        return names, None
    keep = np.random.default_rng(3).permutation(len(pairs))[:words]
    classes = np.array([names.index(pairs[i][1]) for i in keep])
    return names, bytegru.train([pairs[i][0] for i in keep], classes, len(names))


def with_language(docs: DataFrame, names: list[str], weights: bytegru.Weights | None) -> DataFrame:
    """Add lang_pred and score, the mean probability of that language over the text's positions.

    Texts that are null or have no letters are ``und`` with score 0.  So are all
    texts if nothing could be learnt.  All other columns are kept; lang_pred and
    score are replaced if the table has them.
    """
    docs = docs.drop("lang_pred", "score")
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).cast(pa.string())
            best, score = np.full(len(texts), len(names)), np.zeros(len(texts))
            if weights is not None:
                lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
                coded = lists.flatten().dictionary_encode()
                votes = word_votes(weights, coded.dictionary)[coded.indices.to_numpy()]
                row = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
                pooled = np.stack([np.bincount(row, votes[:, c], len(texts)) for c in range(len(names))], axis=1)
                total, spoken = pooled.sum(axis=1), pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
                found = (total > 0) & spoken.to_numpy(zero_copy_only=False)
                best[found] = pooled[found].argmax(axis=1)
                score[found] = pooled[found].max(axis=1) / total[found]
            labels = pa.array([*names, UNKNOWN]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([*batch.columns, labels, pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, learning from four fifths of them by a hash of doc_id."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    names, weights = learn(docs.where(~held_out), F.col("lang"))
    found = with_language(docs.select("doc_id", "text", held_out.alias("held_out")), names, weights)
    return found.select("doc_id", "held_out", "lang_pred", "score")
