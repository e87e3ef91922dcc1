"""Packing token sequences of fixed length by cutting-stock column generation."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from rfmlens.llm.storage import written
from rfmlens.llm.textscan import text_blocks
from rfmlens.llm.tokens import encoder, packed

#: Lengths are planned in steps of this many tokens, so a plan has at most 256 length classes
#: for sequences of 4096 tokens, however many documents there are.
STEP = 16

#: Share of the best earlier prices in those that the next pattern is priced at.
SMOOTHING = 0.9


def cut_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2, step: int = STEP
) -> DataFrame:
    """Token pieces of at most ``length`` ids for every row of ``docs`` (doc_id, text, ...).

    A document's ids are those of its text followed by ``end_id``; NULL and empty texts have that
    id alone. Only documents longer than a sequence are cut. Columns: doc_id, start (ids before
    the piece), length, ids (little-endian unsigned 32-bit), doc_tokens, size (length class), and
    task and place, which number the pieces of each class within the task that made them.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, packed([end_id])
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = []
                for i, text in enumerate(block.texts()):
                    ids = encode(text) + end
                    for at in range(0, len(ids), 4 * length):
                        piece = ids[at : at + 4 * length]
                        size = -(-len(piece) // (4 * step))
                        rows.append((i, at // 4, len(piece) // 4, piece, len(ids) // 4, size, task, seen[size]))
                        seen[size] += 1
                row, *columns = zip(*rows)
                doc_id = batch.column("doc_id").slice(block.first).take(pa.array(row))
                arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow_fields)]
                yield pa.record_batch([doc_id, *arrays], ["doc_id", *(f.name for f in arrow_fields)])

    arrow_fields = [
        pa.field("start", pa.int64()),
        pa.field("length", pa.int64()),
        pa.field("ids", pa.binary()),
        pa.field("doc_tokens", pa.int64()),
        pa.field("size", pa.int32()),
        pa.field("task", pa.int32()),
        pa.field("place", pa.int64()),
    ]
    spark_types = {pa.int64(): LongType(), pa.int32(): IntegerType(), pa.binary(): BinaryType()}
    fields = [StructField(f.name, spark_types[f.type]) for f in arrow_fields]
    return docs.select("doc_id", "text").mapInArrow(scan, StructType([docs.schema["doc_id"], *fields]))


@dataclass
class Pattern:
    """A way to fill one sequence: pieces per length class; and how many sequences use it."""

    pieces: dict[int, int]
    times: int


def best_pattern(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of ``room`` (an unbounded knapsack, by dynamic programming)."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right")
    for r in range(1, room + 1):
        value[r] = value[r - 1]
        if n := fitting[r]:
            gains = value[r - sizes[:n]] + prices[:n]
            if gains[best := int(gains.argmax())] > value[r]:
                value[r], last[r] = gains[best], best
    counts, r = np.zeros(len(sizes)), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            counts[last[r]] += 1
            r -= sizes[last[r]]
    return value[room], counts


def plan_patterns(demand: dict[int, int], room: int, tolerance: float = 1e-3) -> list[Pattern]:
    """Fillings that hold exactly ``demand`` (pieces per size) in nearly the fewest sequences.

    Column generation for the cutting-stock linear program. The simplex basis starts with one
    pattern per size, and a knapsack prices new patterns at a mix of the current prices and the
    best earlier ones, which keeps prices from swinging. The search ends once the number of
    sequences is within ``tolerance`` of the lower bound that those prices prove. Whole multiples
    are used as they are; what rounding leaves, at most one sequence's worth per size, is placed
    first-fit, longest first.
    """
    sizes = np.array(sorted(demand))
    left = np.array([demand[s] for s in sizes.tolist()], np.int64)
    if not len(sizes):
        return []
    fit = room // sizes
    columns, inverse, used = np.diag(fit).astype(float), np.diag(1 / fit), left / fit
    bound, steady = 0.0, inverse.sum(axis=0)
    while used.sum() > (1 + tolerance) * bound:
        prices = inverse.sum(axis=0)
        for tried in (SMOOTHING * steady + (1 - SMOOTHING) * prices, prices):
            value, column = best_pattern(sizes, tried, room)
            if tried @ left / value > bound:
                bound, steady = tried @ left / value, tried / value
            if column @ prices > 1 + 1e-9:
                break
        else:
            break  # no pattern improves the program: it is solved
        step = inverse @ column
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        most = ratios[out]
        used = np.maximum(used - most * step, 0)
        used[out] = most
        columns[:, out] = column
        inverse[out] /= step[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(step[others], inverse[out])
    patterns = []
    for column, times in zip(columns.T.astype(int), np.floor(used + 1e-6).astype(int).tolist()):
        held = column > 0
        times = min([times, *(left[held] // column[held]).tolist()])
        if times > 0:
            left -= times * column
            patterns.append(Pattern(dict(zip(sizes[held].tolist(), column[held].tolist())), times))
    return patterns + _first_fit(dict(zip(sizes.tolist(), left.tolist())), room)


def _first_fit(left: dict[int, int], room: int) -> list[Pattern]:
    """Sequences filled longest piece first; equal sequences share a pattern."""
    filled = Counter()
    while any(left.values()):
        free, pieces = room, {}
        for size in sorted(left, reverse=True):
            if n := min(left[size], free // size):
                pieces[size], free = n, free - n * size
        times = min(left[s] // n for s, n in pieces.items())
        for s, n in pieces.items():
            left[s] -= n * times
        filled[tuple(pieces.items())] += times
    return [Pattern(dict(p), times) for p, times in filled.items()]


def pack_pieces(pieces: DataFrame, length: int = 4096, step: int = STEP) -> DataFrame:
    """``pieces`` of ``cut_documents`` with sequence_id and offset (place in the sequence).

    Only counts per length class reach the driver, which plans patterns from them. Each piece is
    ranked within its class (a base per task plus its place there, so a class holding most
    documents needs no common sort) and takes the slot of that rank. The columns size, task and
    place are dropped; all others are carried along.
    """
    spark = pieces.sparkSession
    stored = written(pieces, "pieces")
    counts = written(stored.groupBy("size", "task").agg(F.count(F.lit(1)).alias("n")), "sizes")
    totals = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    slots, sequence, taken = [], 0, Counter()
    for pattern in plan_patterns(totals, length // step):
        for size, n in pattern.pieces.items():
            slots.append((size, taken[size], taken[size] + n * pattern.times, n, sequence))
            taken[size] += n * pattern.times
        sequence += pattern.times
    slots = spark.createDataFrame(slots, "size int, first long, past long, each long, sequence long")
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("size", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = stored.join(bases, ["size", "task"]).withColumn("rank", F.expr("base + place"))
    placed = ranked.join(F.broadcast(slots), "size").filter("rank >= first AND rank < past")
    placed = placed.withColumn("sequence_id", F.expr("sequence + (rank - first) div each"))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    carried = [c for c in pieces.columns if c not in ("size", "task", "place")]
    return placed.select(*carried, "sequence_id", offset)
