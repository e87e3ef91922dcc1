"""Products bought together, against counting every pair by hand; all baskets are made up."""

import datetime as dt
import random
import time
from itertools import permutations

from rfmlens.operators.baskets import basket_items, products_bought_together
from tests.ledger_lines import line, log

DAY = dt.date(2026, 3, 1)


def plain_pairs(baskets, per_pair):
    n, found = len(baskets), {}
    for basket in baskets.values():
        for pair in permutations(basket, 2):
            found[pair] = found.get(pair, 0) + 1
    held = {p: sum(p in b for b in baskets.values()) for b in baskets.values() for p in b}
    return {
        (a, b): (c, c / n, c / held[a], c * n / (held[a] * held[b])) for (a, b), c in found.items() if c * per_pair >= n
    }


def test_pairs_equal_brute_force(spark):
    pick = random.Random(3)
    baskets = {str(i): set(pick.sample("ABCDEFGHIJ", pick.randint(1, 5))) for i in range(60)}
    lines = [line(i, None if int(i) % 4 else 7, DAY, code) for i, basket in baskets.items() for code in basket]
    lines += lines[:20]  # arrived twice
    lines += [line("C1", 7, DAY, "A"), line("C1", 7, DAY, "B"), line("900", 7, DAY, "SHIP"), line("1", 7, DAY, "FEE")]
    items = basket_items(log(spark, lines))
    for per_pair in (1000, 10, 6):
        rows = products_bought_together(items, per_pair).collect()
        got = {(r.antecedent, r.consequent): tuple(r)[2:] for r in rows}
        assert len(got) == len(rows) and got == plain_pairs(baskets, per_pair)
        assert all(got[a, b][:2] + got[a, b][3:] == got[b, a][:2] + got[b, a][3:] for a, b in got)


def test_a_basket_of_thousands_of_products(spark):
    lines = [line("1", 7, DAY, f"p{i}") for i in range(3000)]
    lines += [line(str(i), 8, DAY, code) for i in range(2, 3000) for code in ("p1", "p2")]
    began = time.time()
    rows = products_bought_together(basket_items(log(spark, lines))).collect()
    assert {(r.antecedent, r.consequent, r.baskets) for r in rows} == {("p1", "p2", 2999), ("p2", "p1", 2999)}
    assert time.time() - began < 60


def test_no_baskets(spark):
    assert products_bought_together(basket_items(log(spark, []))).count() == 0
