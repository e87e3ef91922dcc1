"""Held-out accuracy of the quality classifier on made-up good and broken texts."""

from rfmlens.llm import cotraining
from rfmlens.llm.cotraining import drop_bad_documents, score_quality, train_quality_model
from tests.llm.rows import documents, odd_rows, prose


def quality_rows(spark):
    rows = [(100 + i, " ".join(w + "##!" * (i % 4 == 0) for w in prose(i, 30 + i % 80))) for i in range(500)]
    labels = [(100 + i, int(i % 4 != 0), 0) for i in range(300)]
    return rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_quality_and_kept_rows(spark):
    rows, labels = quality_rows(spark)
    docs = documents(spark, rows + odd_rows())
    model = train_quality_model(docs, labels)
    found = score_quality(docs, model).collect()
    assert len(found) == len(rows) + len(odd_rows())
    held = [(r.score >= 0.5, r.doc_id % 4 != 0) for r in found if (r.doc_id or 0) >= 400]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    kept = drop_bad_documents(docs, model)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.score >= 0.5 for r in found)


def test_all_unlabelled_documents_are_exchanged(spark, monkeypatch):
    rows, labels = quality_rows(spark)
    judged = []

    def count(df, label, written=cotraining.written):
        stored = written(df, label)
        if "p_content" in stored.columns:
            judged.append(stored.count())
        return stored

    monkeypatch.setattr(cotraining, "written", count)
    monkeypatch.setattr(cotraining, "SAMPLE", 60)
    contradicted = labels.unionAll(labels.filter("doc_id < 110").selectExpr("doc_id", "1 - quality", "toxic"))
    assert train_quality_model(documents(spark, rows), contradicted) is not None
    assert judged == [200, 200]


def test_nothing_to_learn_from(spark):
    docs = documents(spark, odd_rows())
    _, labels = quality_rows(spark)
    assert train_quality_model(docs, labels.limit(0)) is None
    assert drop_bad_documents(docs, None).count() == len(odd_rows())
