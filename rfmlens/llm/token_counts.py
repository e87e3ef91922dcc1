"""Token counts that follow edits: only the text around an edit is encoded again."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from rfmlens.llm.tokens import TextEncoder, encoder

#: Characters per segment, before it is extended to the next white space.
SEGMENT = 512


class CountTree:
    """A text in segments that end at white space, with sums of characters and tokens above them.

    ``sums`` is a binary tree in an array: node i has children 2i and 2i + 1, and the segments are
    the last ``leaves`` nodes. Each node holds [characters, tokens]. No token of the tokenizer
    spans white space, so segments can be encoded on their own.
    """

    def __init__(self, text: str, sums: list[list[int]]) -> None:
        self.text, self.sums, self.leaves = text, sums, len(sums) // 2

    @classmethod
    def build(cls, text: str, encode: TextEncoder) -> "CountTree":
        tree = cls(text, [])
        tree._plant(segment_counts(text, encode))
        return tree

    def _plant(self, counts: list[list[int]]) -> None:
        """Makes ``counts`` the segments, and sums them up."""
        self.leaves = 1 << max(0, len(counts) - 1).bit_length()
        self.sums = [[0, 0]] * self.leaves + counts + [[0, 0]] * (self.leaves - len(counts))
        for node in range(self.leaves - 1, 0, -1):
            self._add_up(node)

    @property
    def total(self) -> int:
        return self.sums[1][1]

    def _add_up(self, node: int) -> None:
        left, right = self.sums[2 * node], self.sums[2 * node + 1]
        self.sums[node] = [left[0] + right[0], left[1] + right[1]]

    def _segment_at(self, place: int) -> tuple[int, int]:
        """The segment that holds character ``place``, and where that segment starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.sums[node][0] and self.sums[node + 1][0]:
                start += self.sums[node][0]
                node += 1
        return node, start

    def replace(self, start: int, deleted: int, inserted: str, encode: TextEncoder) -> int:
        """Edits the text and its counts; returns how many characters were encoded again.

        Places beyond the text mean its end. The edited segments are joined by the next one for as
        long as the last word of the new text would run into it, and cut anew once they are long.
        Segments that do not fit in the place of the old ones make the tree grow; that adds up
        known counts, but encodes nothing.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(deleted, 0), len(self.text))
        first, begin = self._segment_at(start)
        last, past = first, begin + self.sums[first][0]
        joined = self.text[begin:start] + inserted
        while past < len(self.text) and (
            past < end or not SPACE.match((joined + self.text[end:past])[-1:])
        ):
            last += 1
            past += self.sums[last][0]
        new = joined + self.text[end:past]
        self.text = self.text[:begin] + new + self.text[past:]
        counts = segment_counts(new, encode) if len(new) > 2 * SEGMENT else [[len(new), tokens(new, encode)]]
        room = last + 1 - first
        if len(counts) > room:
            around = self.sums[self.leaves : first], self.sums[last + 1 :]
            self._plant([c for c in (*around[0], *counts, *around[1]) if c[0]])
            return len(new)
        self.sums[first : last + 1] = counts + [[0, 0]] * (room - len(counts))
        touched = {leaf // 2 for leaf in range(first, last + 1)}
        while touched and max(touched) > 0:
            for node in touched:
                self._add_up(node)
            touched = {node // 2 for node in touched if node > 1}
        return len(new)


SPACE = re.compile(r"[ \n\t\r]")


def next_break(text: str, at: int) -> int:
    """The end of the first ASCII white space at or after ``at``, or of the text."""
    found = SPACE.search(text, at)
    return found.end() if found else len(text)


def tokens(text: str, encode: TextEncoder) -> int:
    """The number of tokens in ``text``."""
    return len(encode.encode(text.encode("utf-8", "replace"))) // 4


def segment_counts(text: str, encode: TextEncoder) -> list[list[int]]:
    """[characters, tokens] of each segment of ``text``."""
    cuts, at = [0], 0
    while at < len(text):
        at = next_break(text, at + SEGMENT)
        cuts.append(at)
    return [[b - a, tokens(text[a:b], encode)] for a, b in zip(cuts, cuts[1:])]


TREE = ArrayType(ArrayType(LongType()))
ARROW_TREE = pa.list_(pa.list_(pa.int64()))


def count_tokens(docs: DataFrame, tokenizer_file: str, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rows of ``carry`` columns, text, n_tokens and its tree of counts, for every row of ``docs``.

    NULL text is empty text and has no tokens. Stored, the result lets ``recount_tokens`` apply
    later edits without reading unchanged text again.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            trees = [CountTree.build(t or "", encode) for t in batch.column("text").to_pylist()]
            arrays = [
                *(batch.column(c) for c in carry),
                pa.array([t.text for t in trees], pa.string()),
                pa.array([t.total for t in trees], pa.int64()),
                pa.array([t.sums for t in trees], ARROW_TREE),
            ]
            yield pa.record_batch(arrays, [*carry, "text", "n_tokens", "tree"])

    fields = [StructField("text", StringType()), StructField("n_tokens", LongType()), StructField("tree", TREE)]
    return docs.select(*carry, "text").mapInArrow(scan, StructType([*(docs.schema[c] for c in carry), *fields]))


def recount_tokens(counted: DataFrame, tokenizer_file: str) -> DataFrame:
    """``counted`` after its edits: rows (doc_id, text, n_tokens_before, n_tokens, tree, encoded_chars).

    ``counted`` comes from ``count_tokens`` with a column edits, an array of (start, deleted,
    inserted) applied in order; NULL means none. n_tokens_before
    counts the text as it was before them. encoded_chars is the text encoded again.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            rows = [[], [], [], [], []]
            columns = (batch.column(c).to_pylist() for c in ("text", "tree", "edits"))
            for text, sums, edits in zip(*columns):
                tree, again = CountTree(text, sums), 0
                before = tree.total
                for e in edits or ():
                    again += tree.replace(e["start"] or 0, e["deleted"] or 0, e["inserted"] or "", encode)
                for column, value in zip(rows, (tree.text, before, tree.total, tree.sums, again)):
                    column.append(value)
            types = pa.string(), pa.int64(), pa.int64(), ARROW_TREE, pa.int64()
            arrays = [batch.column("doc_id"), *(pa.array(r, t) for r, t in zip(rows, types))]
            yield pa.record_batch(arrays, ["doc_id", "text", "n_tokens_before", "n_tokens", "tree", "encoded_chars"])

    fields = [StructField("text", StringType()), *(StructField(n, LongType()) for n in ("n_tokens_before", "n_tokens"))]
    fields += [StructField("tree", TREE), StructField("encoded_chars", LongType())]
    schema = StructType([counted.schema["doc_id"], *fields])
    return counted.select("doc_id", "text", "tree", "edits").mapInArrow(scan, schema)
