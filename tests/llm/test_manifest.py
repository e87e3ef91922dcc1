"""The Merkle manifest against one built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rfmlens.llm.manifest import build_manifest, fold_proof, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, _group string"


def plain_hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return plain_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(digests):
    """The top digest, and for each leaf its siblings from the bottom up."""
    paths, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(at):
            paths[leaf] += [d for i, d in enumerate(runs[place // 16]) if i != place % 16]
        at, nodes = [place // 16 for place in at], [plain_hash(*run) for run in runs]
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([plain_leaf(r) for r in groups[s]]) for s in order]
    root, above = plain_tree([top for top, _ in trees])
    found = []
    for source, (top, paths), more in zip(order, trees, above):
        for row, path in zip(groups[source], paths):
            found.append((row[0], plain_leaf(row), top, root, plain_hash(*path, *more)))
    return sorted(found, key=str)


def made_up_rows(sizes):
    rows, at = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            at += 3
            rows.append((at * 7919 % 100_003, source, None if at % 5 else "en", at, f"text é {at}", "x", "y"))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 1},
        {"a": 17},
        {None: 3, "": 16, "a": 300, "b": 1, "é": 33, "z": 2},
        {f"s{i}": 1 + i % 3 for i in range(40)},
    ],
)
def test_equals_plain_manifest(spark, sizes):
    rows = made_up_rows(sizes)
    rows += [(None, "a", None, None, None, None, None), (None, "a", "en", 1, "", None, None), *rows[:1]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = build_manifest(docs).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")))
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_manifest(rows)


def test_only_unchanged_documents_fold_to_the_root(spark):
    rows = made_up_rows({"a": 40, "b": 5})
    now = F.when(F.col("n_chars") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("now", now)
    found = build_manifest(docs, "now").withColumn("folded", fold_proof(F.col("current_leaf"), F.col("proof")))
    sound = {r.doc_id for r in found.collect() if r.folded == r.root}
    assert sound == {r[0] for r in rows if r[3] % 2}


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
