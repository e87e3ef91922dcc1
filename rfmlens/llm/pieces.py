"""Encoding texts into SentencePiece BPE ids, and ids back into text.

Each distinct word is merged once per task. The new words of a block of texts lie in one flat
NumPy array of symbols, and every round merges the best pair of all those words at once: the
lowest rank found in a word decides, the leftmost of equals goes first, and words without a pair
left leave the array. That is the order in which the SentencePiece library merges, so the ids are
the library's own. Words of more than ``LONG_WORD`` symbols take the same order from a queue,
which stays fast however long they are.
"""

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from rfmlens.llm.textscan import text_blocks
from rfmlens.llm.tokens import BoundedMemo

SPACE = "▁"  # stands for a space in the vocabulary
LONG_WORD = 256
#: Bytes of text whose words are held as Python objects at once.
SLICE_BYTES = 1 << 20
#: Ids that are turned into text at once.
SLICE_IDS = 1 << 20
NO_PAIR = np.int32(2**31 - 1)

UNKNOWN_TEXT = " ⁇ "
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACED_WORD = re.compile(rb" *[^ ]+| +")
WORD_END = re.compile(rb"[^ ] ")


class PieceVocabulary:
    """The pieces of a model file as arrays.

    A symbol is a piece's id, or ``size`` plus the code point of a character that is no piece.
    """

    def __init__(self, model_file: str) -> None:
        model = model_format.ModelProto()
        with open(model_file, "rb") as stored:
            model.ParseFromString(stored.read())
        rules = model.normalizer_spec
        plain = rules.add_dummy_prefix and not (rules.remove_extra_whitespaces or rules.precompiled_charsmap)
        kinds = {p.type for p in model.pieces}
        if model.trainer_spec.model_type != 2 or not plain or kinds != {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models with byte fallback that keep texts as they are can be used")
        self.size = len(model.pieces)
        self._read_merges({p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}, model.pieces)
        self._read_texts(model.pieces)

    def _read_merges(self, ids: dict[str, int], pieces) -> None:
        self.char = np.arange(self.size, self.size + 0x110000, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
        scores = sorted({-pieces[i].score for i in ids.values()})
        ranks = {score: rank for rank, score in enumerate(scores)}
        pairs, joints = {}, set()
        for piece, i in ids.items():
            rank = ranks[-pieces[i].score]
            for cut in range(1, len(piece)):
                joints.add((ord(piece[cut - 1]) << 21) + ord(piece[cut]))
                parts = [int(self.char[ord(p)]) if len(p) == 1 else ids.get(p) for p in (piece[:cut], piece[cut:])]
                if None not in parts:
                    pairs[self.pair(*parts)] = (rank, i)
        self.joints = np.array(sorted(joints) or [-1])
        self.merges = pairs
        self.keys = np.array(sorted(pairs) or [-1])
        found = [pairs.get(k, (NO_PAIR, 0)) for k in self.keys.tolist()]
        self.ranks = np.array([rank for rank, _ in found], np.int32)
        self.merged = np.array([i for _, i in found], np.int64)

    def _read_texts(self, pieces) -> None:
        texts, self.byte = [], np.zeros(256, np.int32)
        for i, p in enumerate(pieces):
            if p.type == BYTE:
                value = int(p.piece[1:-1], 16)
                self.byte[value] = i
                texts.append(bytes([value]))
            else:
                text = {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}.get(p.type, p.piece.replace(SPACE, " "))
                texts.append(text.encode())
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_length = np.array([len(t) for t in texts])
        self.text_start = np.cumsum(self.text_length) - self.text_length
        self.silent = np.array([p.type == CONTROL for p in pieces])
        self.spaced = np.array([p.type == NORMAL and p.piece.startswith(SPACE) for p in pieces])

    def pair(self, left, right):
        """One number for two neighbouring symbols."""
        return left * (self.size + 0x110000) + right

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair of symbols (``NO_PAIR`` if they don't merge) and what it makes."""
        key = self.pair(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR), self.merged[at]


@cache
def vocabulary(model_file: str) -> PieceVocabulary:
    """The vocabulary of a model file, read once per process."""
    return PieceVocabulary(model_file)


def merge_rounds(symbols: np.ndarray, starts: np.ndarray, vocab: PieceVocabulary) -> np.ndarray:
    """Merge words to their end: each merged symbol at its first character's place, -1 elsewhere.

    ``starts`` marks the first symbol of every word.
    """
    out = np.full(len(symbols), -1, np.int64)
    place, last = np.arange(len(symbols)), np.append(starts[1:], True)
    rank = np.full(len(symbols), NO_PAIR)
    joined = np.flatnonzero(~last)
    rank[joined] = vocab.find(symbols[joined], symbols[joined + 1])[0]
    while len(symbols):
        first = np.flatnonzero(starts)
        length = np.diff(np.append(first, len(symbols)))
        lowest = np.minimum.reduceat(rank, first)
        live = np.repeat(lowest < NO_PAIR, length)
        if not live.all():
            out[place[~live]] = symbols[~live]
            symbols, place, rank, starts, last = (a[live] for a in (symbols, place, rank, starts, last))
            length, lowest = length[lowest < NO_PAIR], lowest[lowest < NO_PAIR]
            if not len(symbols):
                break
        word = np.repeat(np.arange(len(length)), length)
        best = np.flatnonzero(rank == lowest[word])
        best = best[np.append(True, word[best[1:]] != word[best[:-1]])]
        symbols[best] = vocab.find(symbols[best], symbols[best + 1])[1]
        last[best] = last[best + 1]
        keep = np.ones(len(symbols), bool)
        keep[best + 1] = False
        symbols, place, rank, starts, last = (a[keep] for a in (symbols, place, rank, starts, last))
        best -= np.arange(len(best))
        changed = np.concatenate((best, best[~starts[best]] - 1))
        rank[changed] = NO_PAIR
        changed = changed[~last[changed]]
        rank[changed] = vocab.find(symbols[changed], symbols[changed + 1])[0]
    return out


def merge_long_word(symbols: np.ndarray, vocab: PieceVocabulary) -> np.ndarray:
    """``merge_rounds`` for a single word, in time about proportional to its length."""
    out = symbols.tolist()
    end = len(out)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    queue = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < end and (found := vocab.merges.get(vocab.pair(out[i], out[j]))):
            heapq.heappush(queue, (found[0], i, j, out[i], out[j], found[1]))

    for i in range(end - 1):
        offer(i, i + 1)
    while queue:
        _, i, j, left, right, merged = heapq.heappop(queue)
        if out[i] != left or out[j] != right or after[i] != j:
            continue
        out[i], out[j] = merged, -1
        after[i] = after[j]
        if after[i] < end:
            before[after[i]] = i
        offer(before[i], i)
        offer(i, after[i])
    return np.array(out, np.int64)


def encode_words(words: list[bytes], vocab: PieceVocabulary) -> list[bytes]:
    """The ids of each word with a space before it, as little-endian 32-bit integers."""
    texts = [" " + w.decode("utf-8", "replace") for w in words]
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    points = np.frombuffer("".join(texts).replace(" ", SPACE).encode("utf-32-le"), np.uint32).astype(np.int64)
    # No merge crosses two neighbouring characters that no piece holds side by side.
    joint = (points[:-1] << 21) + points[1:]
    at = np.minimum(np.searchsorted(vocab.joints, joint), len(vocab.joints) - 1)
    starts = np.append(True, vocab.joints[at] != joint)
    starts[np.cumsum(length)[:-1]] = True
    symbols = vocab.char[points]
    first = np.flatnonzero(starts)
    size = np.diff(np.append(first, len(symbols)))
    short = np.repeat(size <= LONG_WORD, size)
    merged = np.empty(len(symbols), np.int64)
    merged[short] = merge_rounds(symbols[short], starts[short], vocab)
    for begin, n in zip(first[size > LONG_WORD].tolist(), size[size > LONG_WORD].tolist()):
        merged[begin : begin + n] = merge_long_word(symbols[begin : begin + n], vocab)

    place = np.flatnonzero(merged >= 0)
    merged = merged[place]
    spelled = merged >= vocab.size  # characters outside the vocabulary become their bytes
    point = merged - vocab.size
    n_ids = np.where(spelled, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000), 1)
    ids = np.repeat(merged, n_ids).astype("<i4")
    spelling = "".join(map(chr, point[spelled].tolist())).encode()
    ids[np.repeat(spelled, n_ids)] = vocab.byte[np.frombuffer(spelling, np.uint8)]
    word = np.repeat(np.arange(len(words)), length)[place]
    ends = (4 * np.cumsum(np.bincount(word, n_ids, len(words)))).astype(np.int64).tolist()
    raw = ids.tobytes()
    return [raw[a:b] for a, b in zip([0, *ends], ends)]


class PieceEncoder:
    """Encodes UTF-8 texts; remembers a bounded number of words."""

    def __init__(self, vocab: PieceVocabulary, memo_size: int = 200_000) -> None:
        self.vocab, self.memo = vocab, BoundedMemo(memo_size)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers, encoding all new words at once."""
        split = [_words(t) for t in texts]
        known = {w: self.memo.get(w) for w in set().union(*split)}
        new = [w for w, ids in known.items() if ids is None]
        if new:
            for word, ids in zip(new, encode_words(new, self.vocab)):
                known[word] = ids
                self.memo.put(word, ids)
        return [b"".join([known[w] for w in words]) for words in split]


def _words(text: bytes) -> list[bytes]:
    """What follows each space that a word begins with; a text begins with a space of its own."""
    if not text:
        return []
    if b"  " in text or text[0] == 32 or text[-1] == 32:
        return [w[1:] for w in SPACED_WORD.findall(b" " + text)]
    return text.split(b" ")


def _slices(text: bytes) -> Iterator[bytes]:
    """A text in slices that can be encoded one by one, cut at a space between two words."""
    text = text.replace(SPACE.encode(), b" ")
    begin = 0
    while len(text) - begin > SLICE_BYTES and (cut := WORD_END.search(text, begin + SLICE_BYTES)):
        yield text[begin : cut.end() - 1]
        begin = cut.end()
    if begin < len(text) or not begin:
        yield text[begin:]
    else:  # the text ends with the space that was cut
        yield b""


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``ids``, the SentencePiece ids of the whole text.

    ``model_file`` must be readable on every executor. NULL and empty texts have no ids. Other
    columns are kept; one that is named like ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary(model_file))
        for batch in batches:
            for block in text_blocks(batch.column(len(kept)), SLICE_BYTES):
                texts = list(block.texts())
                if len(texts) == 1:
                    slices = list(_slices(texts[0]))
                    found = [b"".join(_encode_slices(slices, encoder))]
                else:
                    found = encoder.encode([t.replace(SPACE.encode(), b" ") for t in texts])
                ends = np.cumsum([0] + [len(f) // 4 for f in found]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(found), "<i4"))
                columns = [batch.column(i).slice(block.first, len(block)) for i in range(len(kept))]
                yield pa.record_batch([*columns, pa.ListArray.from_arrays(pa.array(ends), values)], names)

    names = [f"_{i}" for i in range(len(kept) + 1)]
    rows = docs.select(*(docs[c].alias(n) for c, n in zip([*kept, text], names)))
    fields = [StructField(n, docs.schema[c].dataType) for c, n in zip(kept, names)]
    found = rows.mapInArrow(encode, StructType([*fields, StructField(names[-1], ArrayType(IntegerType(), False))]))
    return found.toDF(*kept, ids)


def _encode_slices(slices: list[bytes], encoder: PieceEncoder) -> Iterator[bytes]:
    for i, part in enumerate(slices):
        # Later slices follow a space even when nothing comes after it.
        yield encoder.encode([part])[0] if part or not i else encode_words([b""], encoder.vocab)[0]


def _replace_bytes(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("single_bytes", _replace_bytes)


def decode_rows(ids: np.ndarray, offsets: np.ndarray, vocab: PieceVocabulary) -> list[str]:
    """The text of each row of ids; the space that encoding puts before a text is taken off."""
    length = vocab.text_length[ids]
    ends = np.concatenate(([0], np.cumsum(length)))
    place = np.arange(ends[-1]) + np.repeat(vocab.text_start[ids] - ends[:-1], length)
    raw = vocab.text[place].tobytes()
    heard = np.append(np.flatnonzero(~vocab.silent[ids]), len(ids))
    first = heard[np.searchsorted(heard, offsets[:-1])]
    trimmed = np.zeros(len(first), bool)
    inside = first < offsets[1:]
    trimmed[inside] = vocab.spaced[ids[first[inside]]]
    begin, end = (ends[offsets[:-1]] + trimmed).tolist(), ends[offsets[1:]].tolist()
    texts = [raw[a:b].decode("utf-8", "single_bytes") for a, b in zip(begin, end)]
    # Bytes on both sides of a silent id make no character together.
    breaks = ends[np.flatnonzero(vocab.silent[ids])]
    for row in np.unique(np.searchsorted(end, breaks)).tolist() if len(breaks) else ():
        cuts = breaks[(breaks > begin[row]) & (breaks < end[row])].tolist()
        parts = zip([begin[row], *cuts], [*cuts, end[row]])
        texts[row] = "".join(raw[a:b].decode("utf-8", "single_bytes") for a, b in parts)
    return texts


def decode_ids(rows: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with the column ``ids`` replaced by ``text``, what the ids stand for.

    Control ids are silent, unknown ones give a question mark, and bytes that are no UTF-8 give
    one replacement character each. NULL ids count as none.
    """
    kept = [c for c in rows.columns if c not in (text, ids)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for batch in batches:
            lists = batch.column(len(kept))
            flat = np.asarray(lists.flatten())
            offsets = np.concatenate(([0], np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))))
            row = 0
            while row < len(lists):
                end = int(np.searchsorted(offsets, offsets[row] + SLICE_IDS, "right")) - 1
                end = max(row + 1, min(end, len(lists)))
                part = flat[offsets[row] : offsets[end]]
                texts = decode_rows(part, offsets[row : end + 1] - offsets[row], vocab)
                columns = [batch.column(i).slice(row, end - row) for i in range(len(kept))]
                yield pa.record_batch([*columns, pa.array(texts, pa.string())], names)
                row = end

    names = [f"_{i}" for i in range(len(kept) + 1)]
    source = rows.select(*(rows[c].alias(n) for c, n in zip([*kept, ids], names)))
    source = source.withColumn(names[-1], F.coalesce(names[-1], F.array().cast("array<int>")))
    fields = [StructField(n, rows.schema[c].dataType) for c, n in zip(kept, names)]
    found = source.mapInArrow(decode, StructType([*fields, StructField(names[-1], StringType())]))
    return found.toDF(*kept, text)
