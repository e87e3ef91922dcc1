"""Quality counts against plain Python, and verdicts on clean and broken made-up texts."""

import re
from collections import Counter

from pyspark.sql import functions as F

from rfmlens.llm.quality_rules import judge_quality
from tests.llm.rows import documents, odd_rows, prose

SPACE = r"[\x20\x09-\x0D]"


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(f"{SPACE}+", text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {w for i, x in enumerate(windows) if times[x] > 1 for w in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.sub(f"{SPACE}+", "", x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated),
    )


TEXTS = [
    "a b c a b c a b c", "x\ny\nx\n \n\t\nx \ny", "a b c d e a b c", "😀 |é| <b>", "a b a b a", "﻿ x y \x85",
    "\n".join(["one two three four"] * 30), "a a a a", "a b c x a b c",
]


def test_counts_equal_plain_python(spark):
    rows = odd_rows() + [(10 + i, t) for i, t in enumerate(TEXTS)]
    got = judge_quality(documents(spark, rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = sorted(((r.doc_id, *(r[n] for n in names), r.base_failed) for r in got), key=str)
    want = []
    for doc_id, text in rows:
        c = plain_counts(text)
        want.append((doc_id, *c, c[0] < 50 or 100 * c[4] > 50 * c[0]))
    assert found == sorted(want, key=str)


def test_outliers_go_and_clean_texts_stay(spark):
    rows = [(i, " ".join(prose(i, 60 + 13 * i % 700))) for i in range(150)]
    rows += [(200 + i, " ".join(w + "$$#" for w in prose(i, 90))) for i in range(40)]
    docs = documents(spark, rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    kept = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert kept == {i: i < 200 for i, _ in rows}


def test_a_source_of_one_document_is_held_against_its_language(spark):
    rows = [(i, " ".join(prose(i, 60 + 13 * i % 700))) for i in range(60)]
    rows += [(100, " ".join(w + "$$#" for w in prose(1, 90))), (101, " ".join(prose(2, 90)))]
    alone = F.when(F.col("doc_id") >= 100, F.col("doc_id").cast("string")).otherwise("src0")
    docs = documents(spark, rows).withColumn("source", alone)
    assert [r.doc_id for r in judge_quality(docs).filter("NOT kept").collect()] == [100]


def test_empty_table(spark):
    assert judge_quality(documents(spark, odd_rows()).limit(0)).count() == 0
