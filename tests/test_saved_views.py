"""Hand-worked results of saved views and line checks, and their plans; all rows are made up."""

import datetime as dt
import hashlib

from rfmlens.operators.quality import order_lines_quality, quarantine_lines
from rfmlens.operators.views import saved_view_coverage, saved_view_kpis

CUSTOMERS = (
    "customer_id long, segment string, country string, value_tier string, monetary double, anomaly_flag string"
)
VIEWS = "view_id long, segments array<string>, countries array<string>, tiers array<string>, search string"


def tables(spark):
    customers = [
        (11, "Champion", "Ardenia", "Premium", 6000.0, "NORMAL"),
        (12, "At Risk", "Ardenia", "Low Value", 100.0, "NORMAL"),
        (21, None, None, "Premium", 1e15, "NORMAL"),
        (22, "At Risk", "Borvale", None, 50.0, "NORMAL"),
    ]
    views = [
        (1, None, None, None, None),
        (2, ["At Risk", "At Risk", None, "Champion"], ["Ardenia"], None, "2$"),
        (3, [], None, None, "1"),
        (4, None, None, ["Premium"], "^2"),
        (5, ["At Risk"], None, ["Low Value"], "("),
    ]
    return spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(views, VIEWS)


def test_coverage_counts_facets_and_searches(spark):
    got = saved_view_coverage(*tables(spark))
    want = [(1, 3, 3, 4), (2, 2, 1, 4), (3, 0, 0, 4), (4, 2, 1, 4), (5, 1, None, 4)]
    assert [tuple(r) for r in got.collect()] == want
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Cartesian" not in plan and "Join Inner\n" not in plan


def test_headline_figures_survive_huge_spend(spark):
    customers, views = tables(spark)
    got = saved_view_kpis(customers.filter("value_tier IS NOT NULL"), views).collect()
    assert [(r.view_id, r.customers, r.countries, r.avg_spend) for r in got] == [
        (1, 3, 1, round((1e15 + 6100) / 3, 2)),
        (2, 2, 1, 3050.0),
        (3, 0, 0, None),
        (4, 2, 1, (1e15 + 6000) / 2),
        (5, 1, 1, 100.0),
    ]


def test_line_checks_count_every_copy_after_the_first(spark):
    at = dt.datetime(2026, 3, 1)
    mug = ("100", "10001", "mug", 1, 2.0, at, 7, "Ardenia", at)
    blank = ("C101", "10001", " ", 1, -2.0, at, None, "Ardenia", at + dt.timedelta(hours=25))
    lines = spark.createDataFrame(
        [mug, mug, mug, blank, ("100", "10001", "cup", *mug[3:])],
        "invoice_no string, stock_code string, description string, quantity int, unit_price double,"
        " invoice_ts timestamp_ntz, customer_id long, country string, loaded_at timestamp_ntz",
    )
    failing = {r.reason: r.lines for r in order_lines_quality(lines).collect()}
    assert failing == {
        "guest_line": 1,
        "price_missing": 0,
        "price_zero": 0,
        "price_negative": 1,
        "cancellation": 1,
        "duplicate_copy": 2,
        "late_arrival": 1,
        "description_missing": 1,
    }


def test_copies_are_compared_only_after_lines_are_dealt_by_invoice(spark):
    at = dt.datetime(2026, 3, 1)
    mug = ("100", "10001", "mug", 1, 2.0, at, None, "Ardenia", at)
    lines = spark.createDataFrame(
        [mug, mug, (*mug[:2], None, *mug[3:])],
        "invoice_no string, stock_code string, description string, quantity int, unit_price double,"
        " invoice_ts timestamp_ntz, customer_id long, country string, loaded_at timestamp_ntz",
    )
    found = quarantine_lines(lines)
    (copy,) = found.filter("reason = 'duplicate_copy'").collect()
    digest = hashlib.sha256(b"mug").hexdigest()
    assert (copy.lines, copy.description, copy.description_digest, copy.invoice_no) == (1, None, digest, "100")
    exchanges = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange " in x]
    assert len(exchanges) == 1 and "hashpartitioning(customer_id" in exchanges[0]
