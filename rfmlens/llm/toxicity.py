"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from rfmlens.llm.features import per_row, ratio, text_statistics
from rfmlens.llm.storage import written
from rfmlens.llm.textscan import ALPHANUMERIC, LETTERS, NOT_SPACE, TextBlock, text_blocks, words

#: At most this many labelled documents of each class fit the model.
SAMPLE_PER_CLASS = 9000
#: Word beginnings of these lengths (and whole words) can enter the learned lexicon.
STEMS = (5, 7)
#: A lexicon entry occurs in this many toxic sample texts, and nearly only in toxic ones.
MIN_TEXTS = 8
MIN_LOG_ODDS = 2.5
#: Common insults, known before any training.
INSULTS = "idiot moron stupid loser scum trash pathetic worthless disgusting clown dumb jerk creep freak bastard bitch"
#: Words that address the reader, in several languages.
ADDRESS = "you your yours yourself u ur tu te toi vous votre du dich dir ihr euch dein usted tus ti"
NEAR = 4


def _hashes(text: str) -> np.ndarray:
    block = next(text_blocks(pa.array([text])))
    return np.unique(words(block, ALPHANUMERIC).hash)


def _units(block: TextBlock) -> tuple[np.ndarray, list[np.ndarray]]:
    """The words of a block, and for each the hashes of its beginnings and of the whole word."""
    found = words(block, LETTERS)
    hashes = [found.hash]
    for k in STEMS:
        end = np.minimum(found.start + k, found.end)
        cut = words(TextBlock(0, _spaced(block.data, found.start, end), block.offsets), LETTERS)
        hashes.append(cut.hash)
    return found, hashes


def _spaced(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``data`` with spaces everywhere but in the given spans."""
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    np.subtract.at(edges, end, 1)
    return np.where(np.cumsum(edges[:-1]) > 0, data, 32).astype(np.uint8)


def toxicity_features(block: TextBlock, lexicon: np.ndarray) -> dict[str, np.ndarray]:
    """Lexicon densities, nearness of second-person words, capitals, punctuation, obfuscation."""
    found, units = _units(block)
    n = np.diff(found.row_start)
    known = np.isin(units[0], _hashes(INSULTS))
    learned = np.zeros(len(known), bool)
    for hashes in units:
        learned |= np.isin(hashes, lexicon)
    address = np.flatnonzero(np.isin(units[0], _hashes(ADDRESS)))
    hits = np.flatnonzero(known | learned)
    near = np.zeros(len(known), bool)
    if len(address) and len(hits):
        place = np.searchsorted(address, hits)
        gap = np.minimum(
            np.abs(address[np.minimum(place, len(address) - 1)] - hits), np.abs(address[np.maximum(place - 1, 0)] - hits)
        )
        near[hits] = gap <= NEAR
    tokens = words(block, NOT_SPACE)
    pieces = np.searchsorted(found.start, tokens.end) - np.searchsorted(found.start, tokens.start)
    general = text_statistics(block, tokens)
    return {
        "insults": ratio(per_row(known, found.row_start), n),
        "learned": ratio(per_row(learned, found.row_start), n),
        "insult_count": np.log1p(per_row(known, found.row_start)),
        "learned_count": np.log1p(per_row(learned, found.row_start)),
        "near_address": ratio(per_row(near, found.row_start), n),
        "address": ratio(per_row(np.isin(units[0], _hashes(ADDRESS)), found.row_start), n),
        "obfuscated": ratio(per_row(pieces > 1, tokens.row_start), np.diff(tokens.row_start)),
        **{k: general[k] for k in ("capitals", "symbols", "shouts", "stops", "digits", "stutters", "log_words")},
    }


FEATURES = (
    "insults", "learned", "insult_count", "learned_count", "near_address", "address", "obfuscated",
    "capitals", "symbols", "shouts", "stops", "digits", "stutters", "log_words",
)


def add_features(docs: DataFrame, lexicon: np.ndarray, carry: tuple[str, ...]) -> DataFrame:
    """Rows of ``carry`` columns and one column x_<name> per feature."""
    names = [f"x_{name}" for name in FEATURES]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [toxicity_features(b, lexicon) for b in text_blocks(batch.column("text"))]
            if blocks:
                arrays = [pa.array(np.concatenate([b[f] for b in blocks]).astype(float)) for f in FEATURES]
                yield pa.record_batch([*(batch.column(c) for c in carry), *arrays], [*carry, *names])

    schema = StructType([*(docs.schema[c] for c in carry), *(StructField(n, DoubleType()) for n in names)])
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(scan, schema)


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Hashes of words and word beginnings that occur almost only in toxic texts.

    ``sample`` has text and toxic (0 or 1). Texts are counted per word within each task first.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            for block in text_blocks(batch.column("text")):
                found, units = _units(block)
                row = found.row().astype(np.uint64)
                pairs = np.unique(np.stack([np.concatenate(units), np.tile(row, len(units))]), axis=1)
                label = toxic[block.first + pairs[1].astype(np.int64)]
                unit, where = np.unique(pairs[0], return_inverse=True)
                bad = np.bincount(where, weights=label, minlength=len(unit)).astype(np.int64)
                all_texts = np.bincount(where, minlength=len(unit)).astype(np.int64)
                arrays = [pa.array(unit.view(np.int64)), pa.array(bad), pa.array(all_texts - bad)]
                yield pa.record_batch(arrays, ["unit", "toxic", "other"])

    classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = classes.get(1, 0) + 1, classes.get(0, 0) + 1
    counts = sample.select("text", "toxic").mapInArrow(scan, "unit long, toxic long, other long")
    counts = counts.groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    odds = F.log((F.col("toxic") + 0.5) / bad) - F.log((F.col("other") + 0.5) / good)
    chosen = counts.filter((F.col("toxic") >= MIN_TEXTS) & (odds >= MIN_LOG_ODDS))
    units = [r["unit"] for r in chosen.orderBy(F.desc("toxic"), "unit").limit(5000).collect()]
    return np.sort(np.array(units, np.int64).view(np.uint64))


class ToxicityModel:
    """A lexicon, boosted trees, and the calibration from their margin to a probability."""

    def __init__(self, lexicon: np.ndarray, trees: GBTClassificationModel, curve: IsotonicRegressionModel) -> None:
        self.lexicon, self.trees, self.curve = lexicon, trees, curve


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"x_{name}" for name in FEATURES], outputCol="features").transform(rows)


def _margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(_vectors(rows)).withColumn("margin", vector_to_array("rawPrediction")[1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from ``labels`` (doc_id, toxic) of ``docs``; None unless both classes occur.

    The sample holds at most ``SAMPLE_PER_CLASS`` labels of each class, so its ids can be
    broadcast. Each of its rows weighs as many labels as it stands for, so that a score is a
    chance among all labels, whatever the cap left of each class. One third of the sample teaches
    the lexicon, one third the trees, and one third the calibration, so that none is judged on
    the rows it learned from.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id IS NOT NULL")
    draw = F.xxhash64("doc_id", F.lit("toxicity"))
    classes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = []
    for label in (0, 1):
        weight = F.lit(max(classes.get(label, 0) / SAMPLE_PER_CLASS, 1.0))
        drawn = known.filter(F.col("toxic") == label).orderBy(draw, "doc_id").limit(SAMPLE_PER_CLASS)
        parts.append(drawn.withColumn("weight", weight))
    ids = parts[0].unionByName(parts[1]).dropDuplicates(["doc_id"])
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    third = F.pmod(F.xxhash64(F.coalesce("text", F.lit("")), F.lit("third")), F.lit(3))
    sample = written(sample.withColumn("third", third), "toxicity")
    lexicon = learn_lexicon(sample.filter("third = 0"))
    rows = written(add_features(sample, lexicon, ("toxic", "third", "weight")), "toxicity")
    sizes = {(r["third"], r["toxic"]) for r in rows.select("third", "toxic").distinct().collect()}
    if not {(1, 0), (1, 1), (2, 0), (2, 1)} <= sizes:
        return None
    trees = GBTClassifier(
        labelCol="toxic", weightCol="weight", maxIter=15, maxDepth=3, stepSize=0.3, seed=1, maxMemoryInMB=64
    )
    trees = trees.fit(_vectors(rows.filter("third = 1")))
    judged = _margin(trees, rows.filter("third = 2"))
    curve = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score", weightCol="weight")
    curve = curve.fit(judged)
    return ToxicityModel(lexicon, trees, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Rows (doc_id, score) for every row of ``docs`` (doc_id, text, ...), from whole texts.

    NULL and empty texts are scored like texts without words; without a model every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    rows = _margin(model.trees, add_features(docs, model.lexicon, ("doc_id",)))
    return model.curve.transform(rows).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
