"""Cancellations matched to purchases, against reversing one unit at a time; all lines are made up."""

import datetime as dt
import random
from collections import Counter

from rfmlens.operators.cancellations import match_cancellations
from tests.ledger_lines import line, log

DAY = dt.date(2026, 3, 1)


def plain_matches(lines):
    found, open_units = Counter(), {}
    for invoice, code, _, quantity, _, _, customer, *_ in sorted(set(lines), key=lambda x: (x[5], x[0])):
        bought = open_units.setdefault((customer, code), [])
        if not invoice.startswith("C"):
            bought += [invoice] * quantity
            continue
        for _ in range(-quantity):
            found[customer, code, invoice, bought.pop() if bought else None] += 1
    return found


def test_matches_equal_single_units(spark):
    pick, lines = random.Random(5), []
    for i in range(600):
        back = pick.random() < 0.4
        day = DAY + dt.timedelta(pick.randrange(90))
        units = pick.randint(1, 9) * (-1 if back else 1)
        lines.append(line(f"{'C' if back else ''}{i}", pick.randrange(4), day, pick.choice("ABC"), units))
    found = match_cancellations(log(spark, lines + lines[::7])).collect()
    assert {tuple(r)[:4]: r.units for r in found} == plain_matches(lines)
    assert len(found) == len(plain_matches(lines))


def test_lines_that_do_not_count(spark):
    lines = [line("1", 7, DAY, "A", 5), line("2", 7, DAY, "A", -5), line("C3", 7, DAY, "A", 2), line("C4", None, DAY, "A", -1)]
    lines += [line("C5", 7, DAY, "SHIP", -1)]
    assert match_cancellations(log(spark, lines)).count() == 0
    huge = [line("1", 7, DAY, "A", 2_000_000_000), line("C2", 7, DAY + dt.timedelta(1), "A", -2_000_000_001)]
    found = match_cancellations(log(spark, huge)).collect()
    assert {r.purchase_invoice: r.units for r in found} == {"1": 2_000_000_000, None: 1}
    assert match_cancellations(log(spark, [])).count() == 0
