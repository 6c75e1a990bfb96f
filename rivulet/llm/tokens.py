"""Token counts of every prefix of a text, for a byte-pair vocabulary in a SentencePiece model file.

A byte-pair encoding has two properties that allow dynamic programming over
prefixes.  The first tokens of an encoded text are the encoding of the text that
they spell.  And a row of tokens is an encoding if every two neighbours are the
encoding of what they spell together.  The encoding of a prefix therefore ends in
the one vocabulary piece that fits the encoding of the shorter prefix before it,
and its count is one more.

No piece reaches across the start of a run of blanks, so texts are cut there, and
the counts of short words are kept for their next occurrence.
"""

from __future__ import annotations

import math
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from rivulet.sources.tables import read_table

#: What the vocabulary writes for a blank.
BLANK = "▁"
#: A run of blanks with the word after it, up to and with the line ends after that.
STRETCH = re.compile(f"{BLANK}*[^{BLANK}\n]*\n*")
#: Texts are cut into stretches this many characters at a time.
SLICE = 1 << 20
#: Counts are remembered for words of up to this many characters, and for so many words.
SHORT, REMEMBERED = 32, 500_000


class Memory(dict):
    """Values of a function by argument, forgotten all at once when there are too many."""

    def __init__(self, function) -> None:
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


class PrefixCounter:
    """Counts tokens as the model's library does, without begin and end tokens."""

    def __init__(self, model: bytes) -> None:
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)}
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in ids if i not in special}
        self.pieces = ahocorasick.Automaton()
        for piece in self.scores:
            self.pieces.add_word(piece, (len(piece), piece))
        self.pieces.make_automaton()
        probe = "   Ａ é\t "
        if library.normalize(probe) != BLANK + probe.replace(" ", BLANK) or not any(map(library.is_byte, ids)):
            raise ValueError("only models that keep texts as they are and spell unknown characters in bytes can be counted")
        if any(re.search(f"[^{BLANK}]{BLANK}|\n[^\n]", piece) for piece in self.scores):
            raise ValueError("the vocabulary has pieces that reach across the start of a word")
        self.edges = Memory(self._edges)
        self.stays = Memory(self._stays)
        self.word = Memory(lambda word: self.prefixes(word)[-1])

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """How a piece grows from its characters: the parts at its left and right edge, each with the time it is merged.

        Merges with high scores come first, so the time of a merge is its score, or
        that of a later merge that it waits for.  None if the text of the piece
        encodes to something else.
        """
        parts = [(char, math.inf, [], []) for char in piece]
        while len(parts) > 1:
            joins = [(self.scores[a[0] + b[0]], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a[0] + b[0] in self.scores]
            if not joins:
                return None
            score, at = max(joins)
            a, b = parts[-at : -at + 2]
            time = min(score, a[1], b[1])
            parts[-at : -at + 2] = [(a[0] + b[0], time, [*a[2], (a[0], time)], [*b[3], (b[0], time)])]
        return [*parts[0][2], (piece, -math.inf)], [*parts[0][3], (piece, -math.inf)]

    def _stays(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces stay apart: no parts that meet at their border merge before one of them is merged away.

        The first piece may be empty.  Of merges with equal scores, the leftmost comes first.
        """
        before, after = self.edges[pair[0]] if pair[0] else None, self.edges[pair[1]]
        if after is None or not pair[0]:
            return after is not None
        lefts, rights = iter(before[1]), iter(after[0])
        (left, left_time), (right, right_time) = next(lefts), next(rights)
        while True:
            score = self.scores.get(left + right)
            if score is not None and score > left_time and score >= right_time:
                return False
            if left_time == right_time == -math.inf:
                return True
            if left_time >= right_time:
                left, left_time = next(lefts)
            else:
                right, right_time = next(rights)

    def prefixes(self, word: str) -> list[int]:
        """Number of tokens of every prefix of a stretch, the empty one first."""
        last, counts, size, stays = [""], [0], 1, self.stays
        for end, (length, piece) in self.pieces.iter(word):  # for each end the longest piece first
            if end < size - 1:
                continue
            while size <= end:  # characters in no piece are spelled in bytes and join nothing
                counts.append(counts[-1] + len(word[size - 1].encode()))
                last.append("")
                size += 1
            if stays[last[size - length], piece]:
                last.append(piece)
                counts.append(counts[size - length] + 1)
                size += 1
        for char in word[size - 1 :]:
            counts.append(counts[-1] + len(char.encode()))
        return counts

    def stretches(self, text: str) -> Iterator[list[str]]:
        """The stretches of a text, a slice of it at a time."""
        text, start = BLANK + text.replace(" ", BLANK), 0
        border = re.compile(f"[^{BLANK}](?={BLANK})")
        while start < len(text):
            cut = border.search(text, start + SLICE)
            end = cut.end() if cut else len(text)
            yield STRETCH.findall(text, start, end)
            start = end

    def total(self, text: str) -> int:
        """Number of tokens of a text."""
        if not text:
            return 0
        return sum(sum(self.word[w] if len(w) <= SHORT else self.prefixes(w)[-1] for w in words) for words in self.stretches(text))

    def every_prefix(self, text: str) -> np.ndarray:
        """Number of tokens of the first 0, 1, 2, ... characters of a text."""
        parts, before = [], 0
        for words in self.stretches(text):
            for word in words:
                counts = np.array(self.prefixes(word)[1:], dtype=np.int32)
                parts.append(counts + before)
                before = int(parts[-1][-1]) if len(counts) else before
        counts = np.concatenate(parts)
        counts[0] = 0  # only the blank that the library puts before a text
        return counts

    def fitting(self, text: str, limit: int) -> int:
        """Length of the longest prefix of at most ``limit`` tokens."""
        before, at = 0, -1
        for words in self.stretches(text) if text else ():
            sums = list(accumulate((self.word[w] if len(w) <= SHORT else self.prefixes(w)[-1] for w in words), initial=before))
            if sums[-1] > limit:
                # Counts at word starts never fall, so the prefix ends in the last word that starts below the limit.
                word = max(bisect_left(sums, limit) - 1, 0)
                counts = self.prefixes(words[word])
                inside = max(i for i, n in enumerate(counts) if sums[word] + n <= limit)
                return max(at + sum(map(len, words[:word])) + inside, 0)
            before, at = sums[-1], at + sum(map(len, words))
        return len(text)


@lru_cache(maxsize=2)
def counter(model: bytes) -> PrefixCounter:
    """One counter a worker and model, so that its memory lasts from batch to batch."""
    return PrefixCounter(model)


def _model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_counts(docs: DataFrame, model_path: str, limit: int) -> DataFrame:
    """Tokens of every document, and how much of it fits a budget: doc_id, n_bytes, n_tokens, n_fitting.

    n_fitting is the number of characters of the longest prefix that encodes to at
    most ``limit`` tokens.  A null text counts as empty.  Every row gives one row;
    other columns are ignored.  The model file is read where this is called and sent to
    the tasks; only vocabularies of byte pairs that keep texts as they are will do.
    """
    model = _model(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(model)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                total = tokens.total(text)
                rows.append((len(text.encode()), total, len(text) if total <= limit else tokens.fitting(text, limit)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_bytes", "n_tokens", "n_fitting"])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_bytes long, n_tokens long, n_fitting long")])
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def prefix_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Token counts of all prefixes of every document: doc_id, prefix_tokens.

    Element i of the array (from 0) is the exact number of tokens of the first i
    characters.  Stored once, it answers any question about truncation: see
    :func:`fitting_length`.  A null text counts as empty and gives [0].
    """
    model = _model(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(model)
        for batch in batches:
            for i in range(batch.num_rows):  # one text a batch, for texts can be long
                counts = tokens.every_prefix(batch.column(1)[i].as_py() or "")
                yield pa.RecordBatch.from_arrays([batch.column(0)[i : i + 1], pa.array([counts])], ["doc_id", "prefix_tokens"])

    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL("prefix_tokens array<int>")])
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def fitting_length(prefix_tokens: Column, limit: int) -> Column:
    """Characters of the longest prefix of at most ``limit`` tokens, from the stored counts."""
    fits = F.transform(prefix_tokens, lambda n: n <= limit)
    return F.size(prefix_tokens) - F.array_position(F.reverse(fits), True)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in a 32,000-piece vocabulary, and whether they exceed a context of 4,096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(read_table(spark, folder, "documents"), path, limit=4096)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"), "n_fitting")
