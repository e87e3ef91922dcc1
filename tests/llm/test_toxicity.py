"""Held-out separation of toxic texts; the insults and texts are made up for the test."""

from rfmlens.llm import toxicity
from rfmlens.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.rows import documents, odd_rows, prose


def toxic_rows(spark):
    rows, labels = [], []
    for i in range(600):
        words = prose(i, 40 + i % 90)
        if i % 3 == 0:
            for at in (3, 17, 30):
                words[at] = ("idiot", "zorgon" + words[0], "loser")[(i + at) % 3]
        rows.append((100 + i, " ".join(words)))
        labels.append((100 + i, 1, int(i % 3 == 0)))
    return rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_toxic_texts_score_high(spark):
    rows, labels = toxic_rows(spark)
    docs = documents(spark, rows + odd_rows())
    model = train_toxicity_model(docs, labels.filter("doc_id < 600"))
    found = score_toxicity(docs, model).collect()
    assert len(found) == len(rows) + len(odd_rows())
    assert all(0 <= r.score <= 1 for r in found)
    held = [(r.score >= 0.5, (r.doc_id - 100) % 3 == 0) for r in found if (r.doc_id or 0) >= 600]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_one_class_or_no_labels(spark):
    rows, labels = toxic_rows(spark)
    docs = documents(spark, odd_rows())
    assert train_toxicity_model(docs, labels.limit(0)) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}


def test_scores_keep_the_class_mix_of_all_labels(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 300)
    docs = documents(spark, [(i, " ".join(prose(i, 12))) for i in range(4000)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(4000)], "doc_id long, toxic int")
    scores = [r.score for r in score_toxicity(docs, train_toxicity_model(docs, labels)).collect()]
    assert abs(sum(scores) / len(scores) - 0.1) < 0.05
