"""Quality classification by co-training a text-content view and a page-metadata view."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rfmlens.llm.features import text_statistics
from rfmlens.llm.storage import written
from rfmlens.llm.textscan import text_blocks

#: At most this many labelled documents take part in training; all documents without a label do.
SAMPLE = 12_000
ROUNDS = 3
#: A pseudo-label is passed on when one view is at least this sure of it.
CONFIDENT = 0.97
VIEWS = {
    "content": ("capitals", "symbols", "shouts", "stops", "digits", "word_length", "repeats", "stutters"),
    "metadata": ("log_words", "log_chars", "log_lines", "line_length", "language", "source"),
}
TEXT_FEATURES = [f for view in VIEWS.values() for f in view if f not in ("language", "source")]


def add_views(docs: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Rows of ``carry`` columns (renamed _0, _1, ...) and one column x_<name> per feature."""
    kept = [f"_{i}" for i in range(len(carry))]
    stated = ["x_language", "x_source"]
    names = [f"x_{f}" for f in TEXT_FEATURES]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [text_statistics(b) for b in text_blocks(batch.column("_text"))]
            if blocks:
                found = [pa.array(np.concatenate([b[f] for b in blocks]).astype(float)) for f in TEXT_FEATURES]
                arrays = [batch.column(c) for c in kept + stated]
                yield pa.record_batch(arrays + found, kept + stated + names)

    # Metadata values are spread over a few buckets, so new sources need no new model.
    hashed = [(F.pmod(F.xxhash64(docs[c]), F.lit(16)) / 16).alias(x) for c, x in zip(("lang", "source"), stated)]
    rows = docs.select(*(docs[c].alias(k) for c, k in zip(carry, kept)), *hashed, docs["text"].alias("_text"))
    fields = [StructField(k, docs.schema[c].dataType) for c, k in zip(carry, kept)]
    fields += [StructField(n, DoubleType()) for n in stated + names]
    return rows.mapInArrow(scan, StructType(fields))


@dataclass
class QualityModel:
    """One forest per view, and the calibrated combination of their log-odds."""

    forests: dict[str, RandomForestClassificationModel]
    bias: float
    weights: list[float]


def _with_chances(rows: DataFrame, forests: dict[str, RandomForestClassificationModel]) -> DataFrame:
    """``rows`` with p_<view>, each view's chance that the document is good."""
    for view, forest in forests.items():
        vectors = VectorAssembler(inputCols=[f"x_{f}" for f in VIEWS[view]], outputCol="_vector").transform(rows)
        scored = forest.transform(vectors)
        rows = scored.select(*rows.columns, vector_to_array("probability")[1].alias(f"p_{view}"))
    return rows


def _log_odds(chance: Column) -> Column:
    kept = F.greatest(F.least(chance, F.lit(0.999)), F.lit(0.001))
    return F.log(kept / (1 - kept))


def _fit(view: str, rows: DataFrame) -> RandomForestClassificationModel:
    vectors = VectorAssembler(inputCols=[f"x_{f}" for f in VIEWS[view]], outputCol="_vector").transform(rows)
    forest = RandomForestClassifier(featuresCol="_vector", labelCol="y", numTrees=20, maxDepth=6, seed=3)
    return forest.fit(vectors)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from ``labels`` (doc_id, quality: 1 good, 0 bad); None unless both classes occur.

    In each round both views judge all documents without a label, and what one view is confident
    of becomes a training label for the other. A third of the labelled sample takes no part in the
    rounds; it calibrates the two views against each other. The labelled sample is bounded by
    ``SAMPLE``. A document with contradicting labels counts as bad.
    """
    draw = F.xxhash64("doc_id", F.lit("quality"))
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
    known = known.agg(F.min("quality").cast("double").alias("y"))
    # Texts are scanned once and where they lie; only the small rows of features are joined.
    rows = written(add_views(docs, ("doc_id",)), "quality").withColumnRenamed("_0", "doc_id")
    labelled = rows.join(F.broadcast(known.orderBy(draw, "doc_id").limit(SAMPLE)), "doc_id")
    labelled = written(labelled.withColumn("part", F.pmod(draw, F.lit(3))), "quality")
    sizes = {(r["part"] == 0, r["y"]) for r in labelled.select("part", "y").distinct().collect()}
    if len(sizes) < 4:
        return None
    taught, pool = labelled.filter("part > 0").drop("part"), rows.join(known.select("doc_id"), "doc_id", "left_anti")
    training = dict.fromkeys(VIEWS, taught)
    for turn in range(ROUNDS):
        forests = {view: _fit(view, training[view]) for view in VIEWS}
        if turn == ROUNDS - 1:
            break
        judged = written(_with_chances(pool, forests), "quality")
        for teacher, pupil in (("content", "metadata"), ("metadata", "content")):
            p = F.col(f"p_{teacher}")
            sure = judged.filter((p >= CONFIDENT) | (p <= 1 - CONFIDENT)).withColumn("y", F.round(p))
            training[pupil] = taught.unionByName(sure.select(taught.columns))
    judged = _with_chances(labelled.filter("part = 0"), forests)
    odds = judged.select("y", *(_log_odds(F.col(f"p_{view}")).alias(view) for view in VIEWS))
    vectors = VectorAssembler(inputCols=list(VIEWS), outputCol="features").transform(odds)
    fit = LogisticRegression(labelCol="y", regParam=1e-3, maxIter=50).fit(vectors)
    return QualityModel(forests, float(fit.intercept), [float(w) for w in fit.coefficients])


def _scored(docs: DataFrame, model: QualityModel | None, carry: tuple[str, ...]) -> DataFrame:
    rows = add_views(docs, carry)
    if model is None:
        return rows.select("*", *(F.lit(1.0).alias(x) for x in ("p_content", "p_metadata", "_score")))
    rows = _with_chances(rows, model.forests)
    odds = sum((w * _log_odds(F.col(f"p_{v}")) for w, v in zip(model.weights, VIEWS)), F.lit(model.bias))
    return rows.withColumn("_score", 1 / (1 + F.exp(-odds)))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Rows (doc_id, p_content, p_metadata, score) for every row of ``docs``, from whole texts.

    ``docs`` has doc_id, text, lang and source, each of which may be NULL; NULL text counts as
    empty text, and NULL metadata as a value of its own. Without a model every score is 1.
    """
    scored = _scored(docs, model, ("doc_id",))
    return scored.select(F.col("_0").alias("doc_id"), "p_content", "p_metadata", F.col("_score").alias("score"))


def drop_bad_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` whose score is at least one half, unchanged."""
    good = _scored(docs, model, tuple(docs.columns)).filter("_score >= 0.5")
    return good.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)))
