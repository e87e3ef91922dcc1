"""Personal data spans against Python's own regular expressions; all identities are made up."""

import re

from pyspark.sql import functions as F

from rfmlens.llm.personal_data import KINDS, find_personal_data, redact
from tests.llm.rows import documents, odd_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def keep(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        odd = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(odd) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [
        (kind, m.start(), m.end())
        for kind in KINDS
        for m in re.finditer(PATTERNS[kind], text or "")
        if keep(kind, m[0])
    ]


TEXTS = [
    "Mail ann.b+c@mail.example.com, or bo@x.y_z@w.example.org. a@b @c.d é@f.gh",
    "host 10.0.0.1 and 300.1.1.1 then 001.02.3.255.7 1.2.3.4.5.6.7.8 version 4.5.6.7",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112; 5500000000000004 0000000000000000 12 34",
    "call +1 (415) 555-0132 now, +49 30 123456 78 or +12 3, ++1.2.3.4.5.6.7.8.9.0 +1234567890123456",
    "é𝒳😀 +44 20 7946 0958 😀 x@y.example 😀 192.0.2.77",
    "write to carl (at) host (dot) example [at] home; phone (415) 555-0188 or 415-555-0199",
    "a" * 20_000 + "@ " + "1" * 20_000 + " " + "1.2." * 3_000 + " a@b" + ".c" * 8_000,
    " ".join(f"u{i}@h{i}.example" for i in range(500)),
]


def test_certain_spans_equal_plain_search(spark):
    rows = odd_rows() + [(10 + i, t) for i, t in enumerate(TEXTS)]
    got = find_personal_data(documents(spark, rows)).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r._spans if s.certain] for r in got}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        assert spans[doc_id] == plain_spans(text), text[:99]


def test_classifier_adds_grouped_numbers_but_no_order_numbers(spark):
    rows = [(i, f"phone +1 415 555 01{i:02}, mail u{i}@host.example.com") for i in range(40)]
    rows += [(50 + i, f"order no. 4111 1111 1111 1{i:03}") for i in range(100, 120)]
    rows += [(90, "my phone (415) 555-0188 ok")]
    got = {r.doc_id: r._spans for r in find_personal_data(documents(spark, rows)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[90]] == [("phone", 9, 23)]
    assert not [s for i in range(150, 170) for s in got[i] if not s.certain]


def test_redaction(spark):
    rows = odd_rows() + [(10, TEXTS[4]), (11, "a@b.example 4111111111111111")]
    docs = documents(spark, rows)
    clean = redact(docs)
    assert clean.columns == docs.columns
    got = {r.doc_id: r.text for r in clean.collect()}
    assert got[10] == "é𝒳😀 <phone> 😀 <email> 😀 <ip>"
    assert got[11] == "<email> <card>"
    assert all(got[i] == t for i, t in odd_rows())


def test_thousands_of_spans_in_one_text(spark):
    found, clean = [], []
    for i in range(30_000):
        found.append(f"é{i} 10.{i % 256}.0.{i % 7}" if i % 3 else f"u{i}@h.example")
        clean.append(f"é{i} <ip>" if i % 3 else "<email>")
    docs = documents(spark, [(1, ", ".join(found) + " end"), (2, "no 10.0.0.1")])
    docs = docs.withColumn("_spans", F.lit("kept")).withColumn("_row", F.lit(7))
    got = redact(docs)
    assert got.columns == docs.columns
    rows = {r.doc_id: r for r in got.collect()}
    assert rows[1].text == ", ".join(clean) + " end"
    assert (rows[2].text, rows[2]["_spans"], rows[2]["_row"]) == ("no <ip>", "kept", 7)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, odd_rows()).filter(F.lit(False))).count() == 0
