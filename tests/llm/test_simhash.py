"""Near-duplicate groups against a brute-force comparison of all pairs."""

import xxhash

from rfmlens.llm.components import connected_components
from rfmlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.rows import documents, odd_rows, prose


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    k = min(k, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(len(words) - k + 1) if words]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, distance=2):
    prints = [plain_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((d, p, least.get(find(i))) for i, (d, p) in enumerate(zip((r[0] for r in rows), prints))), key=str)


def near_copies():
    rows, at = [], 100
    for seed in range(12):
        words = prose(seed, 400)
        for change in range(seed % 5 + 1):
            rows.append((at, " ".join(words)))
            words[(37 * change) % 400] = f"changed{change}"
            at += 7
    return rows


def test_groups_equal_brute_force(spark):
    rows = odd_rows() + near_copies()
    found = near_duplicate_groups(documents(spark, rows)).collect()
    got = sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=str)
    assert got == plain_groups(rows)
    assert len({c for _, _, c in got}) < len(rows) - 10


def test_one_document_of_each_group_stays(spark):
    rows = odd_rows() + near_copies()
    docs = documents(spark, rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    known = [r for r in rows if r[0] is not None]
    want = sorted({c for _, _, c in plain_groups(known)})
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == want
    assert kept.filter("doc_id IS NULL").count() == 1


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, odd_rows()).limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(101, 100), (100, 100), (102, 101)]
    found = connected_components(spark.createDataFrame(edges, "node long, near long")).collect()
    want = {(i, 1) for i in range(2, 41)} | {(101, 100), (102, 100)}
    assert {(r.node, r.root) for r in found} == want
