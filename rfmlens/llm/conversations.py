"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or has pairs of a user's and an assistant's turn, with or without
a system turn before them. Turns can be kept, given the role user or assistant, deleted, or
inserted with empty text, each at a price. Blank and repeated turns must go.

What the rest of a conversation costs depends on the turns alone and on which role may come next,
so it is a short vector. Less its least entry, only few such vectors occur, and tables hold how
every block of ``BLOCK`` turns changes each of them. A conversation is read from its end block by
block, one lookup each; then each block is opened again from its own end, and the edits are read
off forwards. Where several edits cost the same, the first letter in the alphabet is taken.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICE = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: Leaving a truncated turn in place costs this much more.
TRUNCATED_PRICE = 3
FAULTS = ("blank", "duplicate", "truncated")
SPACES = " \t\n\x0b\x0c\r"
BLOCK = 4

# What came last: nothing, the system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a user's or assistant's turn that is inserted or gets its role by an edit.
FREE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = ("su", "ua", "au")

#: Turns as numbers: 0 must go, then each initial (the last stands for all others), sound or truncated.
INITIALS = "sua?"
SYMBOLS = 1 + 2 * len(INITIALS)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs from each state when turns may be inserted first; two are always enough."""
    for _ in range(2):
        costs = [min(c, PRICE[INSERT] + costs[FREE[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that use up a turn: letter, price and next state."""
    yield DELETE, PRICE[DELETE], state
    if symbol:
        initial, extra = INITIALS[(symbol - 1) // 2], (symbol - 1) % 2 * TRUNCATED_PRICE
        if (state, initial) in NEXT:
            yield KEEP, extra, NEXT[state, initial]
        yield REROLE, PRICE[REROLE] + extra, FREE[state]


@dataclass
class BlockTables:
    """Transitions between cost vectors, for one turn and for every block of ``BLOCK`` turns.

    ``moves[vector][symbol][state]`` is the way through one turn: the letters and the next state.
    """

    step: np.ndarray
    block: np.ndarray
    moves: list[list[list[tuple[str, int]]]]


@cache
def block_tables() -> BlockTables:
    """The tables, computed once per process from the prices."""
    far = 1 << 20
    end = _with_inserts([0, far, far, 0])
    vectors, step, moves = {end: 0}, [], []
    queue = [end]
    for after in queue:  # grows while new vectors turn up
        step.append([])
        moves.append([])
        for symbol in range(SYMBOLS):
            used = [min(price + after[state] for _, price, state in _edits(symbol, s)) for s in range(4)]
            costs = _with_inserts(used)
            ways = []
            for state in range(4):
                letters, at = "", state
                while True:
                    options = [(e, price + after[to], to, True) for e, price, to in _edits(symbol, at)]
                    options.append((INSERT, PRICE[INSERT] + costs[FREE[at]], FREE[at], False))
                    letter, _, at, done = min(o for o in options if o[1] == costs[at])
                    letters += letter
                    if done:
                        break
                ways.append((letters, at))
            least = tuple(c - min(costs) for c in costs)
            if least not in vectors:
                vectors[least] = len(vectors)
                queue.append(least)
            step[-1].append(vectors[least])
            moves[-1].append(ways)
    step = np.array(step)
    block = np.arange(len(step))[:, None]
    for _ in range(BLOCK):  # the new symbol stands before those already in the block
        block = step[block].transpose(0, 2, 1).reshape(len(step), -1)
    return BlockTables(step, block, moves)


def cheapest_edits(symbols: bytes) -> tuple[list[str], str]:
    """For each turn the letters up to and including its own edit, and the inserts at the end."""
    tables = block_tables()
    whole = len(symbols) // BLOCK * BLOCK
    places = SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    blocks = np.frombuffer(symbols, np.uint8)[len(symbols) - whole :].reshape(-1, BLOCK) @ places
    ends = [0]  # the vector after each block, from the last one backwards
    for code in blocks[::-1].tolist():
        ends.append(int(tables.block[ends[-1], code]))
    letters, state = [], START
    begin = 0
    for end in range(len(symbols) - whole, len(symbols) + 1, BLOCK):
        part, after = symbols[begin:end], [ends.pop()]
        for symbol in part[:0:-1]:
            after.append(int(tables.step[after[-1], symbol]))
        for symbol, vector in zip(part, reversed(after)):
            found, state = tables.moves[vector][symbol][state]
            letters.append(found)
        begin = end
    return letters, {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}[state]


REPAIRED = StructType(
    [
        StructField("place", LongType()),
        StructField("edit", StringType()),
        StructField("fault", StringType()),
        StructField("turn", LongType()),
        StructField("old_role", StringType()),
        StructField("role", StringType()),
        StructField("text", StringType()),
    ]
)


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn twice: first all turns of a conversation as symbols, then again with their text."""
    blank = F.lit(" ")
    rows = turns.select(
        turns["conv_id"].alias("conv_id"),
        turns["turn"].cast("long").alias("turn"),
        F.coalesce(turns["role"], blank).alias("role"),
        F.coalesce(turns["text"], blank).alias("text"),
    ).withColumn("_digest", F.sha2("text", 256))
    ends = F.rtrim("text", F.lit(SPACES))
    copies = Window.partitionBy("conv_id", "role", "_digest").orderBy(F.col("turn").asc_nulls_first())
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS[:-1]), F.left("role", F.lit(1))), F.lit(0)), F.lit(len(INITIALS)))
    initial = F.when(F.col("role") == "", len(INITIALS)).otherwise(initial)
    faults = rows.withColumn("_ends", F.right(ends, F.lit(1))).withColumn("_copy", F.row_number().over(copies))
    fault = (
        F.when(F.col("_ends") == "", 1)
        .when(F.col("_copy") > 1, 2)
        .when(~F.col("_ends").isin(".", "!", "?"), 3)
        .otherwise(0)
    )
    keys = ("conv_id", "turn", "role", "_digest")
    marks = faults.select(*keys, F.lit(None).cast("string").alias("text"), fault.alias("_fault"), initial.alias("_initial"))
    texts = rows.select(*keys, "text", F.lit(None).cast("int").alias("_fault"), F.lit(None).cast("int").alias("_initial"))
    return marks.unionAll(texts)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation with the cheapest edits that make its structure sound.

    ``turns`` has conv_id, turn, role and text; other columns don't count. Turns are taken by
    ``turn``, NULL first, and equal ones by role and text. A NULL role or text counts as one space.

    Each row has its place in the edited conversation, the edit (D, I, K or R), the turn's first
    fault (blank, duplicate, truncated or empty text), the role before and after, and the text.
    Deleted turns stay listed; inserted ones have no turn and no old role. The rows of a conversation
    come one after another, in order. They pass through one task, as later edits decide about
    earlier ones; it holds a few bytes for each turn, but not its text.
    """
    order = ("conv_id", F.col("text").isNotNull(), F.col("turn").asc_nulls_first(), "role", "_digest")
    rows = _marked(turns).repartition("conv_id").sortWithinPartitions(*order)
    rows = rows.select("conv_id", "turn", "role", "text", "_fault", "_initial")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer = _Repairer()
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                repairer.take(*row)
            yield repairer.found(kind)
        if kind is not None:
            repairer.close()
            yield repairer.found(kind)

    return rows.mapInArrow(repair, StructType([turns.schema["conv_id"], *REPAIRED]))


class _Repairer:
    """Reads marked turns in order and lists the repaired ones."""

    def __init__(self) -> None:
        self.conv, self.symbols, self.faults = None, bytearray(), bytearray()
        self.edits, self.tail, self.at, self.place, self.state = None, "", 0, 0, START
        self.rows = []

    def take(self, conv, turn, role, text, fault, initial) -> None:
        if text is None:  # a mark; texts are never NULL here
            if self.edits is not None:
                self.close()
            self.conv = conv
            self.faults.append(fault)
            self.symbols.append(0 if fault in (1, 2) else 2 * initial - 1 + (fault == 3))
            return
        if self.edits is None:
            self.edits, self.tail = cheapest_edits(bytes(self.symbols))
        *inserts, edit = self.edits[self.at]
        self._insert(inserts)
        new = role
        if edit == REROLE:
            self.state = FREE[self.state]
            new = ROLES[self.state]
        elif edit == KEEP:
            self.state = NEXT[self.state, role[:1]]
        fault = ("", *FAULTS)[self.faults[self.at]]
        self._add(edit, fault, turn, role, new, text)
        self.at += 1

    def _insert(self, letters) -> None:
        for letter in letters:
            self.state = FREE[self.state]
            self._add(letter, "", None, None, ROLES[self.state], "")

    def _add(self, *row) -> None:
        self.rows.append((self.conv, self.place, *row))
        self.place += 1

    def close(self) -> None:
        """End the conversation."""
        self._insert(self.tail)
        rows = self.rows
        self.__init__()
        self.rows = rows

    def found(self, kind: pa.DataType) -> pa.RecordBatch:
        """The rows listed since the last call."""
        columns = list(zip(*self.rows)) or [()] * 8
        self.rows = []
        kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
        names = ["conv_id", *REPAIRED.names]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


COUNTS = ("gaps", *FAULTS, "illegal", "cost")


class _Report:
    """Counts and digests of one conversation, read turn by turn."""

    def __init__(self, conv) -> None:
        self.conv, self.n = conv, dict.fromkeys(COUNTS, 0)
        self.edits, self.digest, self.kept = [], hashlib.sha256(), 0
        self.initial, self.turn = None, None

    def take(self, edit, fault, turn, old_role, role, text) -> None:
        self.edits.append(edit)
        self.n["cost"] += PRICE[edit] + (TRUNCATED_PRICE if fault == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            self.digest.update((("\n" if self.kept else "") + f"{role}:{text}").encode())
            self.kept += 1
        if edit == INSERT:
            return
        if fault:
            self.n[fault] += 1
        if self.initial is not None and self.initial + old_role[:1] not in LEGAL:
            self.n["illegal"] += 1
        self.initial = old_role[:1]
        if turn is not None:
            if self.turn is not None and turn != self.turn:
                self.n["gaps"] += turn - self.turn - 1
            self.turn = turn

    def row(self) -> tuple:
        return (self.conv, *self.n.values(), "".join(self.edits), self.digest.hexdigest())


def repair_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations``: what was wrong, what was done, and a digest.

    ``repaired`` comes straight from :func:`repair_conversations`, as its rows must be in order.
    gaps counts the turn numbers missing between the first and the last; illegal counts
    neighbouring turns whose roles can't follow each other; both are taken before the repair, as
    are blank, duplicate and truncated. audit is the edits in order, and repaired_sha256 the
    digest of the repaired turns as lines of ``role:text``. A conversation without turns has
    zeros, no edits and the digest of empty text.
    """
    kind = repaired.schema["conv_id"]
    fields = [StructField(n, LongType()) for n in COUNTS]
    fields += [StructField(n, StringType()) for n in ("audit", "repaired_sha256")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, conv_type = None, [], None

        def ready() -> pa.RecordBatch:
            kinds = [conv_type, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
            columns = list(zip(*done)) or [()] * len(kinds)
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [kind.name, *(f.name for f in fields)])

        for batch in batches:
            conv_type = batch.schema.field(0).type
            for conv, place, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or place == 0:
                    if now is not None:
                        done.append(now.row())
                    now = _Report(conv)
                now.take(*row)
            yield ready()
            done = []
        if now is not None:
            done.append(now.row())
            yield ready()

    found = repaired.mapInArrow(report, StructType([kind, *fields]))
    ids = conversations.select(F.col("conv_id").alias("_asked")).distinct()
    joined = ids.join(found, F.col("_asked").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(
        F.col("_asked").alias("conv_id"),
        *(F.coalesce(n, F.lit(0)).alias(n) for n in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
