"""Packed sequences: an exact round trip of every token, and a tight fit."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rfmlens.llm.packing import cut_documents, pack_pieces, plan_patterns
from rfmlens.llm.queries import tokenizer_file
from rfmlens.llm.tokens import TextEncoder, encoder
from tests.llm.rows import documents, odd_rows, prose

ODD_TEXTS = [
    "don't I'S it's '", "éa Σίς ΑΣ", "<|endoftext|>x", "a\x1cb c　d", "½ ²a٣ ﻿", "ÇA…! Ñ×÷ª",
    "İstanbul KÅ é", "12.5%", "a" * 300, "", " \n",
]


def test_ids_equal_the_tokenizer():
    plain = Tokenizer.from_file(tokenizer_file())
    plain.encode_special_tokens = True
    fresh = TextEncoder(Tokenizer.from_file(tokenizer_file()), memo_size=4)
    for text in ODD_TEXTS * 2 + [" ".join(ODD_TEXTS)]:
        ids = np.frombuffer(fresh.encode(text.encode()), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, text


def test_every_token_is_packed_once(spark):
    rows = odd_rows() + [(10 + i, " ".join(prose(i, 37 * i % 900 + 1))) for i in range(60)]
    packed = pack_pieces(cut_documents(documents(spark, rows), tokenizer_file())).collect()
    encode = encoder(tokenizer_file())
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in packed:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length <= 4096
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.doc_tokens].append((p.start, ids))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    for doc_id, text in set(rows):
        want = np.frombuffer(encode.encode((text or "").encode()), "<u4").tolist() + [2]
        copies = rows.count((doc_id, text))
        got = sorted(texts[doc_id, len(want)])[::copies]
        assert [i for _, ids in got for i in ids] == want
    total = sum(p.length for p in packed)
    assert len(sequences) <= total / 4096 * 1.05 + 2


def test_plan_holds_the_demand_in_few_sequences():
    pick = np.random.default_rng(5)
    demand = {int(s): int(n) for s, n in zip(range(1, 257), pick.integers(0, 4000, 256)) if n}
    patterns = plan_patterns(demand, 256)
    held = defaultdict(int)
    for p in patterns:
        assert sum(s * n for s, n in p.pieces.items()) <= 256
        for s, n in p.pieces.items():
            held[s] += n * p.times
    assert dict(held) == demand
    assert sum(p.times for p in patterns) <= 1.03 * sum(s * n for s, n in demand.items()) / 256


def test_empty_table(spark):
    pieces = cut_documents(documents(spark, odd_rows()).limit(0), tokenizer_file())
    assert pack_pieces(pieces).count() == 0
