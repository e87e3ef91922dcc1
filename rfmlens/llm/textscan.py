"""Vectorised scanning of Arrow text columns: words, their hashes and k-gram hashes.

The text of many rows is one run of UTF-8 bytes in Arrow memory, so words are found and hashed
with a few NumPy passes over the bytes and no loop over words or rows. Every word separator used
in this package is an ASCII character, and UTF-8 never reuses ASCII bytes inside a longer
character, so working on bytes gives the same words as working on characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes handled in one NumPy pass; a single longer text is handled alone.
BLOCK_BYTES = 1 << 18

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

ALPHANUMERIC = np.zeros(256, bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_low : _high + 1] = True

LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * BLOCK_BYTES)
            factors = np.full(size, BASE, U64)
            factors[0] = 1
            self.up = np.cumprod(factors, dtype=U64)
            factors[1:] = INVERSE
            self.down = np.cumprod(factors, dtype=U64)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class TextBlock:
    """Some consecutive rows of a text column: their bytes and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def texts(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            yield raw[start:end]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The rows of a string column in blocks of about ``block_bytes``; NULL is empty text."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1
        end = min(len(column), max(row + 1, end))
        yield TextBlock(row, raw[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end


@dataclass
class Words:
    """The words of a block: byte spans, 64-bit hashes, and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row_start: np.ndarray

    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.row_start) - 1), np.diff(self.row_start))


def words(block: TextBlock, alphabet: np.ndarray, fold_case: bool = True) -> Words:
    """Maximal runs of ``alphabet`` bytes within each row, hashed (after lower-casing A-Z)."""
    data, offsets = block.data, block.offsets
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = alphabet[data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False  # a row never continues the word of the row before it
    start = np.flatnonzero(inside & ~before)
    goes_on = np.zeros(n + 1, bool)
    goes_on[:n] = inside[1:] & before[1:]
    end = np.flatnonzero(inside & ~goes_on) + 1
    up, down = _POWERS.upto(n + 1)
    sums = np.zeros(n + 1, U64)
    folded = (LOWER[data] if fold_case else data).astype(U64) + U64(1)
    np.cumsum(folded * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(U64))
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """The hash of every ``k`` consecutive word hashes (rows are not kept apart)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, U64)
    out = hashes[:n].copy()
    for i in range(1, k):
        out *= U64(BASE)
        out += hashes[i : n + i]
    return mix(out)


def gram_at(hashes: np.ndarray, begin: np.ndarray, k: int) -> np.ndarray:
    """``grams`` for the runs of ``k`` words that begin at the given places only."""
    out = hashes[begin]
    for i in range(1, k):
        out = out * U64(BASE) + hashes[begin + i]
    return mix(out)
