"""Piece ids and decoded texts against the SentencePiece library."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from rfmlens.llm import pieces
from rfmlens.llm.queries import tokenizer_file
from tests.llm.rows import documents, odd_rows

MODEL = tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def odd_texts():
    pick = random.Random(6)
    texts = [" ", "  ", "a ", " a  b ", "▁", "a▁▁b", " " * 40, "x" + " " * 700 + "y ", "日本語 🎉🎉 \x00\r\n", "aaaa" * 300, "=-" * 400]
    texts += ["".join(pick.choices("ab  tehinr\n.é▁", k=pick.randint(0, 300))) for _ in range(400)]
    return texts + ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=3000))]


def test_round_trip_equals_library(spark, library, monkeypatch):
    rows = odd_rows() + list(enumerate(odd_texts(), 100))
    docs = documents(spark, rows).drop("lang", "source", "n_chars").withColumn("copy", F.col("text"))
    coded = pieces.encode_texts(docs, MODEL)
    assert coded.columns == ["doc_id", "start", "copy", "ids"]
    found = pieces.decode_ids(coded, MODEL).join(coded.select("doc_id", "copy", "ids"), ["doc_id", "copy"]).collect()
    assert len(found) >= len(rows) - 3
    for row in found:
        assert row.ids == library.encode(row.copy)
        assert row.text == library.decode(row.ids)


def test_slices_of_long_texts_equal_the_whole(library, monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_BYTES", 10)
    encoder = pieces.PieceEncoder(pieces.vocabulary(MODEL))
    for text in odd_texts() + ["a b c d e f g h ", "0123456789 ", "0123456789  ", "0123456789 a"]:
        slices = list(pieces._slices(text.encode()))
        found = b"".join(pieces._encode_slices(slices, encoder))
        assert [int.from_bytes(found[i : i + 4], "little") for i in range(0, len(found), 4)] == library.encode(text)


def test_any_ids_decode_like_the_library(library):
    import numpy as np

    pick = random.Random(2)
    rows = [[pick.choice([pick.randrange(32_000), pick.randrange(260)]) for _ in range(pick.randrange(12))] for _ in range(3000)]
    flat, offsets = np.array(sum(rows, []), int), np.cumsum([0] + [len(r) for r in rows])
    assert pieces.decode_rows(flat, offsets, pieces.vocabulary(MODEL)) == [library.decode(r) for r in rows]


def test_empty_table(spark):
    coded = pieces.encode_texts(documents(spark, odd_rows()).limit(0), MODEL)
    assert pieces.decode_ids(coded, MODEL).count() == 0
