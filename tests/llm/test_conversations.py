"""Repaired conversations against a search through every possible list of edits."""

import hashlib
import itertools
import random
import re

from rfmlens.llm.conversations import BLOCK, cheapest_edits, repair_conversations, repair_report

PRICES = {"D": 4, "I": 3, "K": 0, "R": 3}
SCHEMA = "conv_id long, turn long, role string, text string, place string"


def plain_faults(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def plain_repair(rows):
    """The best (cost, letters, repaired lines) of all edits with up to two inserts at a time."""
    faults, best = plain_faults(rows), None
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
            continue
        cost = sum(PRICES[e] + 3 * (f == "truncated" and e != "D") for f, e in zip(faults, edits))
        for inserts in itertools.product(range(3), repeat=len(rows) + 1):
            total = cost + 3 * sum(inserts)
            letters = "".join("I" * n + e for n, e in zip(inserts, (*edits, "")))
            if best and (total, letters) >= best[:2]:
                continue
            lines, made, left = [], "", iter(rows)
            for letter in letters:
                role, text = next(left) if letter != "I" else ("", "")
                if letter in "IR":
                    role = "assistant" if made[-1:] == "u" else "user"
                if letter != "D":
                    lines.append(f"{role}:{text}")
                    made += role[:1] or "?"
            if re.fullmatch("(s?(ua)+)?", made):
                best = total, letters, lines
    return best


def plain_report(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    rows = [(" " if r is None else r, " " if x is None else x) for _, r, x in turns]
    known = {t for t, _, _ in turns if t is not None}
    faults = plain_faults(rows)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    cost, letters, lines = plain_repair(rows)
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        letters,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_reports_equal_a_full_search(spark):
    pick = random.Random(4)
    texts = ["Yes.", "No!", "Why", "", None, " \n", "So so. \n", "é", "Yes.?"]  # made up for the test
    talks = {
        conv: [
            (pick.choice([None, n, n, n + pick.randint(0, 3)]), pick.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]), pick.choice(texts))
            for n in range(pick.randint(1, 5))
        ]
        for conv in range(60)
    }
    talks = {c: list({t[0]: t for t in talk}.values()) for c, talk in talks.items()}
    rows = [(c, *t, "x") for c, talk in talks.items() for t in talk]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    asked = spark.createDataFrame([(c,) for c in (*talks, 99)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(repair_conversations(turns), asked).collect()}
    want = {c: plain_report(t) for c, t in talks.items()}
    want[99] = (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert got == want


def test_long_conversation_equals_one_without_blocks():
    pick = random.Random(8)
    for size in (*range(2 * BLOCK + 2), 500):
        symbols = bytes(pick.randrange(9) for _ in range(size))
        letters, tail = cheapest_edits(symbols)
        assert len(letters) == size and all(set(x[:-1]) <= {"I"} and x[-1] in "DKR" for x in letters)
        spent = sum(PRICES[x] for x in "".join(letters) + tail)
        spent += sum(3 for s, x in zip(symbols, letters) if s and s % 2 == 0 and x[-1] != "D")
        far = 10**9
        costs = {"": 0, "s": far, "u": far, "a": far}  # by what came last, forwards
        for s in (*symbols, None):
            for _ in range(2):
                costs["u"], costs["a"] = (
                    min(costs["u"], 3 + min(costs[""], costs["s"], costs["a"])),
                    min(costs["a"], 3 + costs["u"]),
                )
            if s is None:
                break
            new = {k: 4 + v for k, v in costs.items()}
            if s:
                initial, extra = "sua?"[(s - 1) // 2], 3 * (s % 2 == 0)
                to_user, to_assistant = min(costs[""], costs["s"], costs["a"]) + extra, costs["u"] + extra
                new["u"] = min(new["u"], to_user + 3 * (initial != "u"))
                new["a"] = min(new["a"], to_assistant + 3 * (initial != "a"))
                if initial == "s":
                    new["s"] = min(new["s"], costs[""] + extra)
            costs = new
        assert spent == min(costs[""], costs["a"])


def test_repaired_turns_keep_their_order_and_text(spark):
    rows = [(7, 0, "user", "Hi.", "x"), (7, 1, "user", "Hello.", "x"), (7, 2, "user", "Hi.", "x"), (None, None, None, None, None)]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = [tuple(r)[1:] for r in found if r.conv_id == 7]
    assert kept == [
        (0, "K", "", 0, "user", "user", "Hi."),
        (1, "R", "", 1, "user", "assistant", "Hello."),
        (2, "D", "duplicate", 2, "user", "user", "Hi."),
    ]
    assert [(r.edit, r.fault) for r in found if r.conv_id is None] == [("D", "blank")]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(repair_conversations(none), none).count() == 0
