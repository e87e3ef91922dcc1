"""Yearly forecasts from made-up invoice logs."""

import datetime as dt
import os

import pytest

from rfmlens.operators.history import measures_at
from rfmlens.operators.lifetime import fit_rates, forecast, purchase_patterns, purchases_from, with_pattern
from rfmlens.plans import ledger
from tests.ledger_lines import line, log

START, NOW = dt.date(2025, 1, 1), dt.date(2026, 1, 1)


def expected(spark, lines):
    customers = with_pattern(measures_at(log(spark, lines), [NOW]))
    patterns = purchase_patterns(customers).cache()
    return {r.customer_id: r for r in forecast(customers, patterns, fit_rates(patterns)).collect()}


def test_rates_are_found_for_frequent_and_rare_customers(spark):
    lines = []
    for customer in range(60):  # half of them buy 36 times a year, the others about once
        gap = 10 if customer % 2 else 300
        lines += [line(f"{customer}-{d}", customer, START + dt.timedelta(days=d), price=10.0) for d in range(customer % 5, 365, gap)]
    found = expected(spark, lines)
    assert all(30 < found[c].expected_invoices < 42 for c in range(1, 60, 2))
    assert all(0.5 < found[c].expected_invoices < 2.5 for c in range(0, 60, 2))
    assert all(r.expected_revenue == pytest.approx(10 * r.expected_invoices) for r in found.values())
    refunded = [line("C1", 3, dt.date(2025, 12, 1), quantity=-1, price=9999.0)]
    assert expected(spark, lines + refunded)[3].expected_revenue == 0
    assert expected(spark, []) == {}


def test_purchases_of_the_year(spark):
    lines = [
        line("1", 7, dt.date(2025, 12, 31)),
        line("2", 7, NOW),
        line("2", 7, NOW),  # arrived twice
        line("C3", 7, dt.date(2026, 12, 31), quantity=-1, price=0.5),
        line("4", 7, dt.date(2027, 1, 1)),
        line("C5", 8, NOW, quantity=-1),
    ]
    assert sorted(tuple(r) for r in purchases_from(log(spark, lines), NOW).collect()) == [(7, 1, 1.5), (8, 0, -2.0)]


def test_forecasts_beat_simple_rules_or_come_close(spark, data_root):
    quality = ledger.lifetime_value_quality(spark, os.path.join(data_root, "sf0.01")).first()
    assert quality.deviance <= 1.3 * quality.deviance_by_frequency
    assert quality.top_revenue >= 0.9 * quality.top_revenue_by_spend
