"""Dense statistics of texts, computed for a whole block of documents at once."""

import numpy as np

from rfmlens.llm.textscan import NOT_SPACE, TextBlock, Words, words


def _among(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


UPPER = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _among("abcdefghijklmnopqrstuvwxyz")
DIGITS = _among("0123456789")
SYMBOLS = _among("#*$%&|<>{}[]=~^_\\@")
SHOUTS = _among("!?")
STOPS = _among(".,;:'\"()-")
BREAKS = _among("\n")
CHARACTERS = np.ones(256, bool)
CHARACTERS[0x80:0xC0] = False  # the later bytes of a longer character


def per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``marks`` within each row."""
    sums = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
    return np.diff(sums[offsets])


def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, and 0 where ``b`` is 0."""
    return a / np.maximum(b, 1)


def text_statistics(block: TextBlock, found: Words | None = None) -> dict[str, np.ndarray]:
    """Named statistics of every row of a block; rows without text have zeros."""
    found = found or words(block, NOT_SPACE)
    count = {
        name: per_row(table[block.data], block.offsets)
        for name, table in {
            "upper": UPPER, "lower": LOWER, "digits": DIGITS, "symbols": SYMBOLS,
            "shouts": SHOUTS, "stops": STOPS, "breaks": BREAKS, "chars": CHARACTERS,
        }.items()
    }
    n = np.diff(found.row_start)
    row = found.row()
    order = np.argsort(found.hash, kind="stable")
    again = np.zeros(len(order), bool)
    again[order[1:]] = (found.hash[order[1:]] == found.hash[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    stutter = np.zeros(len(order), bool)
    stutter[1:] = (found.hash[1:] == found.hash[:-1]) & (row[1:] == row[:-1])
    return {
        "capitals": ratio(count["upper"], count["upper"] + count["lower"]),
        "symbols": ratio(count["symbols"], n),
        "shouts": ratio(count["shouts"], n),
        "stops": ratio(count["stops"], n),
        "digits": ratio(count["digits"], count["chars"]),
        "word_length": ratio(per_row(found.end - found.start, found.row_start), n),
        "repeats": ratio(per_row(again, found.row_start), n),
        "stutters": ratio(per_row(stutter, found.row_start), n),
        "log_words": np.log1p(n),
        "log_chars": np.log1p(count["chars"]),
        "log_lines": np.log1p(count["breaks"]),
        "line_length": np.log1p(ratio(count["chars"], count["breaks"] + 1)),
    }
