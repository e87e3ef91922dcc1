"""Benchmark passages in documents, against a plain search for every window."""

import re

import pytest

from rfmlens.llm import decontamination
from rfmlens.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.rows import documents, odd_rows, prose


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_marks(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        parts = plain_words(item)
        k = min(13, len(parts))
        for window in {tuple(parts[i : i + k]) for i in range(len(parts) - k + 1) if parts}:
            for at in range(len(words) - k + 1):
                if tuple(words[at : at + k]) == window:
                    hit.update(range(at, at + k))
                    found.add(str(item_id if item_id is not None else ""))
    return len(words), sorted(hit), sorted(found)


ITEMS = [(i, " ".join(prose(i, 20 + i))) for i in range(12)]
ITEMS += [(12, "Only Four-words here"), (13, ITEMS[3][1]), (14, None), (15, "!!"), (None, " ".join(prose(99, 14))), (16, "é")]


def rows():
    out = odd_rows() + [(9, "é"), (10, "é é x é")]
    for i in range(40):
        text = prose(100 + i, 60 + i)
        piece = ITEMS[i % 12][1].split()
        text[i : i + i % 5] = piece[: 10 + i % 7]  # below, at and above the window length
        if i % 9 == 0:
            text += ["only", "FOUR", "words,", "here"]
        out.append((20 + i, " ".join(text)))
    return out + [(70, ITEMS[5][1].upper() + "?"), (71, ITEMS[5][1] * 2), (72, ITEMS[16][1])]


@pytest.mark.parametrize("bits", [1 << 28, 64])
def test_marks_equal_plain_search(spark, monkeypatch, bits):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", bits)  # with 64, nearly everything passes the filter
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = []
    for r in find_contamination(documents(spark, rows()), items).collect():
        hit = [w for a, b in zip(r.hits[::2], r.hits[1::2]) for w in range(a, b)]
        got.append((r.doc_id, r.n_words, hit, r["items"]))
    want = [(i, *plain_marks(t, ITEMS)) for i, t in rows()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_only_contaminated_rows_go(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = documents(spark, rows()).withColumn("n_words", docs_text_length())
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    want = [i for i, t in rows() for n, hit, _ in [plain_marks(t, ITEMS)] if not (hit and 20 * len(hit) >= n)]
    assert sorted(map(str, want)) == sorted(str(r.doc_id) for r in kept.collect())


def docs_text_length():
    from pyspark.sql import functions as F

    return F.length("text")


def test_a_passage_of_every_item_and_document(spark):
    passage = " ".join(prose(7, 20))
    items = spark.createDataFrame([(i, f"{passage} q{i}") for i in range(300)], "item_id long, text string")
    docs = documents(spark, [(i, f"x{i % 9} {passage}") for i in range(200)])
    found = find_contamination(docs, items).collect()
    every = sorted(str(i) for i in range(300))
    assert len(found) == 200
    assert all((r.n_words, r.hits, r["items"]) == (21, [1, 21], every) for r in found)


def test_empty_tables(spark):
    docs = documents(spark, odd_rows())
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert find_contamination(docs, items.limit(0)).filter("size(hits) > 0").count() == 0
