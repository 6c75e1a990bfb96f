"""Token counts of prefixes against the tokenizer's library, on made-up texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from rivulet.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  a  b ", "\n\n x\n", "<s> </s> <0x0A> <unk>", "▁ ▁a", "ﬁ Ａ　界😀é\x00", " " * 70 + "x" + "=" * 90, "word " * 40_000, "界a" * 20_000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def texts(library, n):
    """Texts made of random vocabulary pieces and of few letters, where many merges compete."""
    rng = random.Random(4)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    for i in range(n):
        yield "".join(rng.choice(pieces if i % 2 else "aeinrst hlo\n") for _ in range(rng.randint(1, 30)))


def test_every_prefix_has_the_count_of_the_library(library):
    counter = tokens.counter(tokens._model(PATH))
    for text in [*texts(library, 300), *ODD[:8]]:
        counts = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.every_prefix(text).tolist() == counts if text else True
        for limit in (0, 1, 7, 30):
            assert counter.fitting(text, limit) == max(i for i, n in enumerate(counts) if n <= limit)


def test_long_texts_are_counted_slice_by_slice(library, monkeypatch):
    counter = tokens.counter(tokens._model(PATH))
    monkeypatch.setattr(tokens, "SLICE", 50)
    for text in [" ".join(texts(library, 100)), *ODD]:
        assert counter.total(text) == len(library.encode(text))
    assert len(library.encode(ODD[8][: counter.fitting(ODD[8], 999)])) == 999


def test_documents_keep_their_rows(spark, library):
    rows = [(i, t, 5) for i, t in enumerate(ODD)] + [(None, None, 5), (1, " ", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = tokens.token_counts(table, PATH, limit=100).collect()
    sizes = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows]
    assert sorted(map(str, (tuple(r)[:3] for r in got))) == sorted(map(str, sizes))
    assert tokens.token_counts(table.where("false"), PATH, limit=100).count() == 0


def test_stored_counts_answer_truncation(spark, library):
    table = spark.createDataFrame([(1, "Hello there, general"), (2, None)], "doc_id long, text string")
    counts = tokens.prefix_tokens(table, PATH)
    got = {r[0]: r[1] for r in counts.select("doc_id", tokens.fitting_length(counts["prefix_tokens"], 2)).collect()}
    text = "Hello there, general"
    assert got == {1: max(i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= 2), 2: 0}
