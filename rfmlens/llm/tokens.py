"""Token ids of whole texts, encoding each distinct word once.

Works with tokenizers that drop white space and never join characters across it (word-level BPE
with word ends). A text's ids are then the ids of its white-space separated chunks in order, so
a chunk met before is answered from memory. The memory holds a bounded number of chunks.
"""

import re
import struct
from functools import cache

from tokenizers import Tokenizer, pre_tokenizers

#: Lower-cased chunks made of these parts only are split without the full tokenizer: letters of
#: ASCII and Latin-1, single digits, and ASCII punctuation but for the apostrophe.
PARTS = r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+"

PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class BoundedMemo:
    """A dictionary of at most twice ``size`` entries; the older half goes when it is full."""

    def __init__(self, size: int) -> None:
        self.size, self.new, self.old = size, {}, {}

    def get(self, key):
        found = self.new.get(key)
        if found is None and (found := self.old.get(key)) is not None:
            self.put(key, found)
        return found

    def put(self, key, value) -> None:
        if len(self.new) >= self.size:
            self.old, self.new = self.new, {}
        self.new[key] = value


class TextEncoder:
    """Encodes UTF-8 texts to token ids, held as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer: Tokenizer, memo_size: int = 200_000) -> None:
        self.tokenizer = tokenizer
        self.tokenizer.encode_special_tokens = True
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts = re.compile(PARTS)
        self.only_parts = re.compile(f"(?:{PARTS})+")
        self.chunks = BoundedMemo(memo_size)
        self.words = BoundedMemo(memo_size)

    def encode(self, text: bytes) -> bytes:
        """The ids of ``text``, without special tokens; empty for text without tokens."""
        chunks = text.split()
        new = self.chunks.new
        found = [new.get(c) for c in chunks]
        if None in found:
            found = [self._chunk(c) if ids is None else ids for c, ids in zip(chunks, found)]
        return b"".join(found)

    def _chunk(self, chunk: bytes) -> bytes:
        ids = self.chunks.get(chunk)
        if ids is None:
            letters = chunk.rstrip(PUNCTUATION)
            if letters.isalpha():  # ASCII letters, then perhaps punctuation
                ids = self._word(letters.lower())
                if len(letters) < len(chunk):
                    ids += self._word(chunk[len(letters) :])
            else:
                ids = self._mixed(chunk.decode("utf-8", "replace"))
            self.chunks.put(chunk, ids)
        return ids

    def _mixed(self, chunk: str) -> bytes:
        lower = chunk.lower()
        if self.only_parts.fullmatch(lower):
            return b"".join(self._word(x.encode()) for x in self.parts.findall(lower))
        return packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)

    def _word(self, word: bytes) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            text = word.decode()
            if not word.isascii():
                text = self.to_bytes.pre_tokenize_str(text)[0][0]
            ids = packed([t.id for t in self.tokenizer.model.tokenize(text)])
            self.words.put(word, ids)
        return ids


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


def encoder(tokenizer_file: str) -> TextEncoder:
    """A fresh encoder for one task: its memory goes when the task ends, the tokenizer stays."""
    return TextEncoder(_tokenizer(tokenizer_file))
