"""Edited token counts against encoding the edited text afresh."""

import random

from pyspark.sql import functions as F

from rfmlens.llm.queries import tokenizer_file
from rfmlens.llm.token_counts import CountTree, count_tokens, recount_tokens, tokens
from rfmlens.llm.tokens import encoder
from tests.llm.rows import documents, odd_rows, prose


def test_random_edits_equal_a_fresh_count():
    encode, pick = encoder(tokenizer_file()), random.Random(3)
    for size in (0, 1, 30, 900, 5000):
        tree = CountTree.build(" ".join(prose(size, size)), encode)
        text = tree.text
        for _ in range(60):
            start, deleted = pick.randint(0, len(text) + 2), pick.choice((0, 1, 5, 700))
            inserted = pick.choice(("", " ", "x", "don't stop ", "é\n", " ".join(prose(size, 300))))
            again = tree.replace(start, deleted, inserted, encode)
            text = text[:start] + inserted + text[start + deleted :]
            assert tree.text == text
            assert tree.total == tokens(text, encode)
            assert tree.sums[1][0] == len(text)
            assert again <= len(text)


def test_edits_after_large_insertions_and_many_appends_stay_cheap():
    encode = encoder(tokenizer_file())
    tree = CountTree.build("some words " * 20, encode)
    tree.replace(100, 0, " ".join(prose(1, 60_000)), encode)
    assert all(tree.replace(place, 1, "x", encode) < 2000 for place in range(0, len(tree.text), 9999))
    assert tree.total == tokens(tree.text, encode)
    tree = CountTree.build("", encode)
    again = sum(tree.replace(len(tree.text), 0, f"and {i} more words. ", encode) for i in range(2000))
    assert again < 2000 * 1100
    assert tree.total == tokens(tree.text, encode)


def test_documents_with_edits(spark):
    docs = documents(spark, odd_rows())
    edit = F.struct(F.lit(2).cast("long").alias("start"), F.lit(1).cast("long").alias("deleted"), F.lit("ab c").alias("inserted"))
    docs = docs.withColumn("edits", F.when(F.col("doc_id") > 1, F.array(edit)))
    counted = count_tokens(docs, tokenizer_file(), ("doc_id", "edits"))
    found = recount_tokens(counted, tokenizer_file()).collect()
    encode = encoder(tokenizer_file())
    texts = [(i, (t or "")[:2] + "ab c" + (t or "")[3:] if i and i > 1 else t or "") for i, t in odd_rows()]
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(texts, key=str)
    assert all(r.n_tokens == tokens(r.text, encode) for r in found)
    assert max(r.encoded_chars for r in found) < 2000
    assert recount_tokens(counted.limit(0), tokenizer_file()).count() == 0


def test_the_count_before_the_edits_stays(spark):
    cut = F.struct(F.lit(0).cast("long").alias("start"), F.lit(9).cast("long").alias("deleted"), F.lit("").alias("inserted"))
    docs = documents(spark, [(1, "one two three four"), (2, None)]).withColumn("edits", F.array(cut))
    found = recount_tokens(count_tokens(docs, tokenizer_file(), ("doc_id", "edits")), tokenizer_file()).collect()
    encode = encoder(tokenizer_file())
    want = {1: (tokens("one two three four", encode), tokens("hree four", encode)), 2: (0, 0)}
    assert {r.doc_id: (r.n_tokens_before, r.n_tokens) for r in found} == want
