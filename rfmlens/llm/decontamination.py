"""Finding benchmark passages in documents by winnowed word k-gram fingerprints."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rfmlens.llm.storage import written
from rfmlens.llm.textscan import ALPHANUMERIC, U64, gram_at, grams, text_blocks, words

#: Words in a window: the shortest passage that counts as shared.
WINDOW = 13
#: Words in a fingerprinted k-gram. The least hash of every WINDOW - GRAM + 1 consecutive k-grams
#: is kept, so two texts that share a window keep at least one common fingerprint in it.
GRAM = 7
#: Bits of the filter that spares documents without benchmark text the join: 64 per benchmark
#: window, but never more than this (32 MB). Beyond it more rows reach the join; none is lost.
SIEVE_BITS = 1 << 28
#: Bits that every hash sets in the filter.
PROBES = 8
#: Parts into which the rows of one window or one text are dealt when they are joined.
PARTS = 16


def _extremes(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out[: len(out) - step], out[step:])
        done += step
    return out


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Marks the hashes that are the least of some ``width`` consecutive ones."""
    if len(hashes) < width:
        return np.ones(len(hashes), bool)
    least = _extremes(hashes, width, np.minimum)
    edge = np.zeros(width - 1, U64)
    reach = _extremes(np.concatenate((edge, least, edge)), width, np.maximum)
    return reach == hashes


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Rows (item, length, window, first, grams) for every window of ``items`` (item_id, text).

    An item shorter than a window, but with words, is one shorter window. ``grams`` holds the
    hashes of the k-grams of a full window, of which the least is its fingerprint.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block, ALPHANUMERIC)
                item, length, window, fingerprint = [], [], [], []
                for row, (a, b) in enumerate(zip(found.row_start[:-1].tolist(), found.row_start[1:].tolist())):
                    if a == b:
                        continue
                    size = min(WINDOW, b - a)
                    hashes = grams(found.hash[a:b], size)
                    least = hashes
                    if size == WINDOW:
                        least = _extremes(grams(found.hash[a:b], GRAM), WINDOW - GRAM + 1, np.minimum)
                    item += [block.first + row] * len(hashes)
                    length += [size] * len(hashes)
                    window.append(hashes.view(np.int64))
                    fingerprint.append(least.view(np.int64))
                yield pa.record_batch(
                    [
                        batch.column("item").take(pa.array(item, pa.int64())),
                        pa.array(length, pa.int64()),
                        pa.array(np.concatenate([np.zeros(0, np.int64), *window])),
                        pa.array(np.concatenate([np.zeros(0, np.int64), *fingerprint])),
                    ],
                    ["item", "length", "window", "fingerprint"],
                )

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return named.mapInArrow(scan, "item string, length long, window long, fingerprint long").distinct()


@dataclass
class Sieve:
    """A Bloom filter over 64-bit hashes, and the lengths of the windows in it."""

    cells: np.ndarray
    lengths: list[int]

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """The places of the hashes that may be in the filter; of those outside, almost all are left out."""
        left = np.arange(len(hashes))
        for probe in range(PROBES):
            bit = _bit(hashes[left], probe, 64 * len(self.cells))
            left = left[(self.cells[bit >> U64(6)] >> (bit & U64(63))) & U64(1) == 1]
        return left


def _bit(hashes: np.ndarray, probe: int, bits: int) -> np.ndarray:
    """The bit that each hash sets at one of its probes; ``bits`` is a power of two."""
    return (hashes + U64(probe) * (hashes >> U64(32) | U64(1))) & U64(bits - 1)


def build_sieve(windows: DataFrame) -> Sieve:
    """The filter over all windows and fingerprints; only its bits reach the driver."""
    bits = min(SIEVE_BITS, 1 << (64 * windows.count() + 64).bit_length())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(bits // 64, U64)
        for batch in batches:
            for column in batch.columns:
                hashes = column.to_numpy().view(U64)
                for probe in range(PROBES):
                    bit = _bit(hashes, probe, bits)
                    np.bitwise_or.at(cells, bit >> U64(6), U64(1) << (bit & U64(63)))
        used = np.flatnonzero(cells)
        yield pa.record_batch([pa.array(used), pa.array(cells[used].view(np.int64))], ["cell", "value"])

    parts = windows.select("window", "fingerprint").mapInArrow(fill, "cell long, value long")
    found = parts.groupBy("cell").agg(F.bit_or("value").alias("value")).toArrow()
    cells = np.zeros(bits // 64, U64)
    cells[found.column("cell").to_numpy()] = found.column("value").to_numpy().view(U64)
    return Sieve(cells, sorted(r.length for r in windows.select("length").distinct().collect()))


def _candidates(hashes: np.ndarray, row_start: np.ndarray, sieve: Sieve) -> Iterator[tuple]:
    """(rows, first words, lengths, hashes) of the windows of a block that pass the filter."""
    for size in sieve.lengths:
        if size == WINDOW:
            fingerprints = grams(hashes, GRAM)
            chosen = np.flatnonzero(winnow(fingerprints, WINDOW - GRAM + 1))
            hit = chosen[sieve.passes(fingerprints[chosen])]
            # A window that holds a common fingerprint begins at most WINDOW - GRAM words before it.
            begin = np.unique(hit[:, None] - np.arange(WINDOW - GRAM + 1))
            begin = begin[(begin >= 0) & (begin <= len(hashes) - WINDOW)]
            window = gram_at(hashes, begin, WINDOW) if len(begin) else np.zeros(0, U64)
        else:
            window = grams(hashes, size)
            begin = np.arange(len(window))
        held = sieve.passes(window)
        begin, window = begin[held], window[held]
        row = np.searchsorted(row_start, begin, "right") - 1
        whole = begin + size <= row_start[row + 1]
        yield row[whole], (begin - row_start[row])[whole], np.full(whole.sum(), size), window[whole]


def _scan(batch: pa.RecordBatch, sieve: Sieve) -> tuple[np.ndarray, list, list[np.ndarray]]:
    """Words per row, a digest of each text with candidates (else None), and all candidates."""
    n_words, keys, found = [np.zeros(0, np.int64)], [None] * len(batch), [(np.zeros(0, np.int64),) * 4]
    for block in text_blocks(batch.column("text")):
        of = words(block, ALPHANUMERIC)
        n_words.append(np.diff(of.row_start))
        for row, begin, size, window in _candidates(of.hash, of.row_start, sieve):
            found.append((row + block.first, begin, size, window.view(np.int64)))
            for r in np.unique(row).tolist():
                text = block.data[block.offsets[r] : block.offsets[r + 1]]
                keys[block.first + r] = hashlib.sha256(text.tobytes()).digest()
    return np.concatenate(n_words), keys, [np.concatenate(column) for column in zip(*found)]


def _parts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")


def _shared_windows(docs: DataFrame, windows: DataFrame, sieve) -> DataFrame:
    """Rows (text_key, begin, length, window, part) for every benchmark window in a distinct text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, keys, (row, *found) = _scan(batch, sieve.value)
            key = pa.array([keys[r] for r in row.tolist()], pa.binary())
            yield pa.record_batch([key, *map(pa.array, found)], ["text_key", "begin", "length", "window"])

    found = docs.select("text").mapInArrow(scan, "text_key binary, begin long, length long, window long").distinct()
    found = found.withColumn("part", F.pmod(F.xxhash64("text_key", "begin"), F.lit(PARTS)).cast("int"))
    return found.join(windows.select("length", "window", _parts()), ["length", "window", "part"], "left_semi")


def _marks(shared: DataFrame, windows: DataFrame) -> DataFrame:
    """Per text_key: hits, the merged ranges of its shared windows, and the items they are from."""
    in_text = Window.partitionBy("text_key").orderBy("begin", "end")
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    ranges = shared.select("text_key", "begin", (F.col("begin") + F.col("length")).alias("end"))
    ranges = ranges.withColumn("opens", F.coalesce(F.col("begin") > reach, F.lit(True)).cast("int"))
    run = F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0))
    ranges = ranges.withColumn("run", run).groupBy("text_key", "run").agg(F.min("begin").alias("a"), F.max("end").alias("b"))
    ordered = F.sort_array(F.collect_list(F.struct("a", "b")))
    hits = ranges.groupBy("text_key").agg(F.flatten(F.transform(ordered, lambda r: F.array(r["a"], r["b"]))).alias("hits"))
    once = shared.select("text_key", "length", "window", "part").distinct()
    named = once.join(windows.select("item", "length", "window", _parts()), ["length", "window", "part"])
    items = named.select("text_key", "item").distinct().groupBy("text_key")
    return hits.join(items.agg(F.sort_array(F.collect_list("item")).alias("items")), "text_key")


def _marked(docs: DataFrame, benchmark: DataFrame, carry: list[str]) -> DataFrame:
    """``find_contamination`` with the carried columns named _0, _1, ... against clashes."""
    windows = written(benchmark_windows(benchmark), "windows")
    sieve = docs.sparkSession.sparkContext.broadcast(build_sieve(windows))
    marks = _marks(written(_shared_windows(docs, windows, sieve), "shared"), windows)
    names = [f"_{i}" for i in range(len(carry))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, keys, _ = _scan(batch, sieve.value)
            arrays = [*(batch.column(c) for c in [*names, "part"]), pa.array(n_words), pa.array(keys, pa.binary())]
            yield pa.record_batch(arrays, [*names, "part", "n_words", "text_key"])

    kept = [StructField(n, docs.schema[c].dataType) for n, c in zip(names, carry)]
    more = [StructField("part", LongType()), StructField("n_words", LongType()), StructField("text_key", BinaryType())]
    part = F.pmod(F.xxhash64(docs["doc_id"]), F.lit(PARTS)).alias("part")
    rows = docs.select(*(docs[c].alias(n) for n, c in zip(names, carry)), part, docs["text"].alias("text"))
    rows = rows.mapInArrow(scan, StructType([*kept, *more]))
    none = F.array().cast("array<long>"), F.array().cast("array<string>")
    clean = rows.filter("text_key IS NULL").select(*names, "n_words", none[0].alias("hits"), none[1].alias("items"))
    found = rows.filter("text_key IS NOT NULL").join(marks.select("*", _parts()), ["text_key", "part"], "left")
    hits = (F.coalesce(c, empty).alias(c) for c, empty in zip(("hits", "items"), none))
    return clean.unionByName(found.select(*names, "n_words", *hits))


def find_contamination(docs: DataFrame, benchmark: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, ...), the benchmark windows that occur in its text.

    Columns: those of ``carry``, then n_words; hits, the word positions [first, past, first, ...]
    covered by an occurrence of a window; and items, the ids of the items found, as strings in
    order. NULL and empty texts have no words and no hits. An item without an id is reported as
    an empty string, and repeated items count once.

    Documents are read where they lie. Their fingerprints meet a filter of bounded size first; the
    windows around those that pass are joined with the benchmark's, each distinct text once. Only
    documents with such windows are shuffled, to meet what was found in their text.
    """
    marked = _marked(docs, benchmark, list(carry))
    return marked.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(carry)), "n_words", "hits", "items")


def contaminated(n_hit, n_words):
    """Whether a document counts as contaminated: a twentieth of its words or more are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def hit_words():
    """The number of words in the ranges of column ``hits``."""
    signed = F.transform("hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without its contaminated rows; every column and every other row is kept."""
    marked = _marked(docs, benchmark, docs.columns)
    clean = marked.filter(~contaminated(hit_words(), F.col("n_words")))
    return clean.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)))
