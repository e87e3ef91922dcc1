"""Language identification: sparse multinomial logistic regression on character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rfmlens.llm.textscan import text_blocks

#: Hashed n-gram features, for n from 1 to 3.
BUCKETS = 1 << 14
#: At most about this many labelled documents per language fit the weights. Document
#: frequencies are counted over all labelled documents.
SAMPLE_PER_LANGUAGE = 1500
EPOCHS = 3
RATE, SMOOTH, L1, L2 = 2.0, 1.0, 2e-3, 1e-3
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, points, 32).astype(np.uint32)


def ngram_counts(text: bytes) -> np.ndarray | None:
    """Counts of the hashed 1- to 3-grams of a text's lower-case letters; None without letters."""
    lower = text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace")
    points = _letters()[np.frombuffer(lower, "<u4")]
    if not (points != 32).any():
        return None
    points = np.concatenate(([32], points, [32])).astype(np.uint64)
    one, two, three = points, points[:-1] << np.uint64(21), points[:-2] << np.uint64(42)
    grams = (one, two | one[1:], three | two[1:] | one[2:])
    mixed = np.concatenate([(g * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50) for g in grams])
    return np.bincount(mixed.astype(np.int64), minlength=BUCKETS)


@dataclass
class Model:
    """Learned weights per language and feature, and what turns counts into scores."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    idf: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[str, float]:
        p = _softmax((self.weights @ _length_one(counts * self.idf) + self.bias) / self.temperature)
        return self.languages[best := int(p.argmax())], float(p[best])


def _length_one(x: np.ndarray) -> np.ndarray:
    return x / (np.sqrt(x @ x) or 1.0)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """How many documents have letters, and how many have each feature; summed by Spark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                for text in block.texts():
                    if (counts := ngram_counts(text)) is not None:
                        held[:-1] += counts > 0
                        held[-1] += 1
        some = np.flatnonzero(held)
        yield pa.record_batch([pa.array(some), pa.array(held[some])], ["feature", "n"])

    parts = docs.select("text").mapInArrow(scan, "feature long, n long")
    held = np.zeros(BUCKETS + 1, np.int64)
    for row in parts.groupBy("feature").agg(F.sum("n").alias("n")).collect():
        held[row["feature"]] = row["n"]
    return int(held[-1]), held[:-1]


def _sparse(counts: np.ndarray) -> np.ndarray:
    """The features that occur and their counts, as two rows of 16-bit numbers."""
    at = np.flatnonzero(counts)
    return np.stack([at, np.minimum(counts[at], 65535)]).astype("<u2")


def _sample(docs: DataFrame) -> tuple[list[str], list[np.ndarray]]:
    """Languages and n-gram counts of a bounded sample, even across languages."""
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return [], []
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, SAMPLE_PER_LANGUAGE / n)))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    chosen = docs.filter(draw < F.element_at(share, F.col("lang")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_counts(t) for b in text_blocks(batch.column("text")) for t in b.texts()]
            packed = [None if c is None else _sparse(c).tobytes() for c in found]
            yield pa.record_batch([batch.column("lang"), pa.array(packed, pa.binary())], ["lang", "counts"])

    table = chosen.select("lang", "text").mapInArrow(scan, "lang string, counts binary").filter("counts IS NOT NULL")
    rows = table.toArrow()
    return rows.column("lang").to_pylist(), [np.frombuffer(c, "<u2").reshape(2, -1) for c in rows.column("counts").to_pylist()]


def train_language_model(docs: DataFrame) -> Model | None:
    """A model of the languages named in ``docs`` (doc_id, text, lang); None when there are none.

    Follow-the-regularised-leader updates with an L1 and L2 penalty keep most weights at exactly
    zero. A fifth of the sample is kept apart to set the temperature that makes scores honest.
    """
    docs = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    n, frequency = _document_frequencies(docs)
    labels, counts = _sample(docs)
    if not labels:
        return None
    idf = np.log((1 + n) / (1 + frequency)) + 1
    languages = sorted(set(labels))
    of = np.array([languages.index(x) for x in labels])
    order = np.random.default_rng(7).permutation(len(of))
    held, used = order[: len(of) // 5], order[len(of) // 5 :]
    rows = [(at.astype(np.int64), _length_one(n * idf[at])) for at, n in counts]
    weights, bias = _follow_leader([rows[i] for i in used], of[used], len(languages))
    judged = held if len(held) else used
    logits = np.array([weights[:, at] @ x + bias for at, x in (rows[i] for i in judged)])
    truth = of[judged]
    temperatures = np.geomspace(0.05, 10, 60)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in temperatures]
    return Model(languages, weights, bias, float(temperatures[int(np.argmin(losses))]), idf)


def _follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], of: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    z, squares = np.zeros((k, BUCKETS + 1)), np.zeros((k, BUCKETS + 1))
    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            w = _leader(z[:, at], squares[:, at])
            error = _softmax(w @ x)
            error[of[i]] -= 1
            gradient = np.outer(error, x)
            more = squares[:, at] + gradient**2
            z[:, at] += gradient - (np.sqrt(more) - np.sqrt(squares[:, at])) / RATE * w
            squares[:, at] = more
    w = _leader(z, squares)
    return w[:, :-1], w[:, -1]


def _leader(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Weights that minimise the regularised sum of all gradients so far."""
    pull = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
    return -pull / ((SMOOTH + np.sqrt(squares)) / RATE + L2)


def identify_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """Rows (doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text, ...).

    Whole texts are read. Texts that are NULL, empty or without a letter, and all texts when no
    language was learned, are "und" with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in text_blocks(batch.column("text")):
                for text in block.texts():
                    counts = None if shared.value is None else ngram_counts(text)
                    found.append((UNKNOWN, 0.0) if counts is None else shared.value.predict(counts))
            names, scores = [x[0] for x in found], [x[1] for x in found]
            arrays = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch(arrays, ["doc_id", "lang_pred", "score"])

    fields = [docs.schema["doc_id"], StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.select("doc_id", "text").mapInArrow(scan, StructType(fields))
