"""Held-out accuracy of language identification on small made-up languages."""

import random

from pyspark.sql import functions as F

from rfmlens.llm.language import identify_language, train_language_model
from tests.llm.rows import documents, odd_rows

SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "eit", "öde"], "cc": ["я", "да", "ми", "ко"]}


def text(lang, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(pick.randint(3, 60)))


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(10 + i, text(sorted(SYLLABLES)[i % 3], i)) for i in range(240)]
    docs = documents(spark, rows + odd_rows() + [(7, "12 !? 3")])
    lang = F.element_at(F.array(*map(F.lit, sorted(SYLLABLES))), (F.pmod(F.col("doc_id") - 10, F.lit(3)) + 1).cast("int"))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") >= 10, lang))
    model = train_language_model(docs.filter("doc_id < 200"))
    found = identify_language(docs, model).collect()
    assert len(found) == len(rows) + len(odd_rows()) + 1
    held = [r for r in found if (r.doc_id or 0) >= 200]
    right = sum(r.lang_pred == sorted(SYLLABLES)[(r.doc_id - 10) % 3] for r in held)
    assert right >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2, 3, 7}


def test_nothing_to_learn_from(spark):
    docs = documents(spark, odd_rows())
    model = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_language(docs, model).collect()} == {"und"}
