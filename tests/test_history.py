"""Measures, segments and forecasts at past dates, from made-up invoice logs."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from rfmlens.operators.churn import churn_scores, purchase_habits, window_starts
from rfmlens.operators.history import measures_at, segment_migration, segments_at
from rfmlens.plans import ledger
from tests.ledger_lines import line, log

APRIL, JULY, OCTOBER = (dt.date(2026, m, 1) for m in (4, 7, 10))


def test_measures_count_lines_before_each_date(spark):
    lines = [
        line("1", 7, dt.date(2026, 3, 31), price=5.0),
        line("1", 7, dt.date(2026, 4, 1), price=1.0),  # the same invoice, continued the next day
        line("C2", 7, dt.date(2026, 5, 1), quantity=-1, price=5.0),
        line("3", 7, dt.date(2026, 8, 2), price=9.0),
        line("3", 7, dt.date(2026, 8, 2), price=9.0),
        line("C4", 8, dt.date(2026, 3, 1), quantity=-1),
        line("5", 8, dt.date(2026, 6, 30)),
        line("6", None, dt.date(2026, 6, 30)),
        line("7", 9, dt.date(2026, 10, 1)),
    ]
    found = measures_at(log(spark, lines), [OCTOBER, APRIL, JULY])
    got = {(r.as_of, r.customer_id): tuple(r)[2:5] for r in found.collect()}
    assert got == {
        (APRIL, 7): (1, 1, 5.0),
        (JULY, 7): (91, 1, 1.0),
        (OCTOBER, 7): (60, 2, 10.0),
        (JULY, 8): (1, 1, 0.0),
        (OCTOBER, 8): (93, 1, 0.0),
    }


def test_moves_start_without_a_segment(spark):
    lines = [line("1", 7, dt.date(2026, 3, 1)), line("2", 8, dt.date(2026, 5, 1))]
    rows = segment_migration(segments_at(measures_at(log(spark, lines), [APRIL, JULY]))).collect()
    # One customer alone is at or below every recency cut and above no other.
    assert [tuple(r) for r in rows if r.as_of == APRIL] == [(APRIL, None, "New Customers", 1)]
    assert {(r.from_segment, r.customers) for r in rows if r.as_of == JULY} == {(None, 1), ("New Customers", 1)}


def test_last_date_equals_todays_scores(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    last = ledger.segment_migration(spark, data_dir).filter(F.col("as_of") == F.lit(dt.date(2027, 1, 1)))
    moved = {r[0]: r[1] for r in last.groupBy("to_segment").agg(F.sum("customers")).collect()}
    assert moved == {r[0]: r[1] for r in ledger.rfm_scores(spark, data_dir).groupBy("segment").count().collect()}


def habits_of(spark, lines):
    starts = window_starts(OCTOBER)
    return purchase_habits(measures_at(log(spark, lines), starts))


def buying_log():
    """Half of the customers buy every month, the others once."""
    pick, lines = random.Random(1), []
    for customer in range(120):
        first = dt.date(2025, 1, 1) + dt.timedelta(days=pick.randint(0, 500))
        for month in range(24 if customer % 2 else 1):
            day = first + dt.timedelta(days=30 * month)
            if day < dt.date(2027, 1, 1):
                lines.append(line(f"{customer}-{month}", customer, day))
    return lines


def test_churn_is_foreseen_from_earlier_lines_alone(spark):
    lines = buying_log()
    scores = {r.customer_id: r for r in churn_scores(habits_of(spark, lines), OCTOBER).collect()}
    assert all(r.churned == (c % 2 == 0) for c, r in scores.items() if c % 2 == 0 or r.frequency < 24)
    regular = [r.churn_probability for c, r in scores.items() if c % 2]
    assert max(regular) < min(r.churn_probability for c, r in scores.items() if not c % 2)
    earlier = [x for x in lines if x[5].date() < OCTOBER]
    later = [line("z", c, dt.date(2026, 11, 1)) for c in range(0, 500, 3)]
    changed = {r.customer_id: r.churn_probability for r in churn_scores(habits_of(spark, earlier + later), OCTOBER).collect()}
    assert changed == {c: r.churn_probability for c, r in scores.items()}


def test_without_earlier_windows_every_chance_is_one_half(spark):
    rows = churn_scores(habits_of(spark, [line("1", 7, dt.date(2026, 9, 30))]), OCTOBER).collect()
    assert [(r.customer_id, r.churn_probability, r.churned) for r in rows] == [(7, 0.5, True)]
