"""Hand-worked results for inputs that are easy to lose or to trip over; all rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rfmlens.functions.rounding import mean_half_up
from rfmlens.operators.dashboard import histogram
from rfmlens.operators.derive import derive_rfm_snapshot, orders_measures
from rfmlens.operators.views import saved_view_coverage
from rfmlens.plans import batch
from rfmlens.streaming.rfm_measures import (
    line_stream,
    read_invoice_log,
    read_rfm_measures,
    start_rfm_measures_stream,
)
from tests.snapshots import snapshot

LINES = (
    "invoice_no string, stock_code string, description string, quantity int, unit_price double,"
    " invoice_ts timestamp_ntz, customer_id long, country string, loaded_at timestamp_ntz"
)


def line(invoice, customer, day, price=2.0):
    at = dt.datetime(2026, 3, day)
    return (invoice, "10001", "mug", 1, price, at, customer, "Ardenia", at)


def test_stream_keeps_late_lines_and_starts_with_guests(spark, scratch_dir):
    feed, out, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "out", "ckpt"))
    query = None
    for row in (line("100", None, 1), line("101", 7, 30), line("102", 7, 9), line("102", 7, 9)):
        arrived = spark.createDataFrame([row], LINES)
        arrived.write.mode("append").parquet(feed)
        query = query or start_rfm_measures_stream(line_stream(spark, feed, arrived.schema), out, ckpt)
        query.processAllAvailable()
    query.stop()
    assert [(r.customer_id, r.frequency, r.monetary) for r in read_rfm_measures(spark, out).collect()] == [(7, 2, 4.0)]


def test_merged_invoice_log_replaces_earlier_batches(spark, scratch_dir):
    feed, out, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "out", "ckpt"))
    query = None
    for row in (line("100", 7, 20), line("101", 7, 21), line("102", 8, 22), line("100", 7, 2, 5.0), line("103", 7, 1)):
        arrived = spark.createDataFrame([row], LINES)
        arrived.write.mode("append").parquet(feed)
        query = query or start_rfm_measures_stream(line_stream(spark, feed, arrived.schema), out, ckpt, merge_every=2)
        query.processAllAvailable()
    query.stop()
    got = {r.customer_id: (r.frequency, r.monetary) for r in read_rfm_measures(spark, out).collect()}
    assert got == {7: (3, 11.0), 8: (1, 2.0)}
    schema = spark.read.parquet(os.path.join(out, "invoice_log", "data")).drop("batch_id", "attempt").schema
    last = int(spark.read.parquet(os.path.join(out, "invoice_log", "commits")).agg(F.max("batch_id")).first()[0])
    log = read_invoice_log(spark, out, schema, last)
    merged = last - 1 if last % 2 == 0 else last - 2
    assert log.agg(F.min("batch_id")).first()[0] == merged
    assert log.agg(F.sum("amount")).first()[0] == 13


def test_missing_prices_add_nothing(spark):
    lines = spark.createDataFrame([line("100", 7, 1, None), line("101", 7, 2, None)], LINES)
    assert [(r.frequency, r.monetary) for r in derive_rfm_snapshot(lines).collect()] == [(2, 0.0)]


def test_orders_without_a_customer_make_none(spark):
    rows = [(1, dt.date(2026, 1, 1), 40.0, "1-URGENT"), (None, dt.date(2026, 1, 11), 9.0, "1-URGENT")]
    orders = spark.createDataFrame(rows, "o_custkey long, o_orderdate date, o_totalprice double, o_orderpriority string")
    customer = spark.createDataFrame([(1, 1)], "c_custkey long, c_nationkey long")
    nation = spark.createDataFrame([(1, "ARDENIA")], "n_nationkey long, n_name string")
    got = orders_measures(orders, customer, nation).collect()
    assert [(r.customer_id, r.recency, r.frequency, r.monetary) for r in got] == [(1, 10, 1, 0.2)]


def test_huge_measures_do_not_stop_means_or_histograms(spark):
    rows = spark.createDataFrame([("a", 1e15), ("a", 3e15), ("b", 0.005), ("b", 0.015), ("c", 1e300)], "k string, x double")
    means = {r.k: r.m for r in rows.groupBy("k").agg(mean_half_up(F.col("x"), 2).alias("m")).collect()}
    assert means == {"a": 2e15, "b": 0.01, "c": 1e300}
    bins = histogram(spark.createDataFrame([(-1e15,), (0.0,), (1.0,)], "x double"), "x", 500).collect()
    assert [(b.bin, b.customers) for b in bins] == [(0, 1), (39, 2)]


@pytest.mark.parametrize(("spend", "mean"), [("1000000000000000", 500000000000005.0), ("1e300", 5e299), ("20", 15.0)])
def test_batch_reports_take_one_huge_spend(spark, scratch_dir, spend, mean):
    rows = [(1, "5", "2", "10", "At Risk"), (2, "5", "2", spend, "Champion")]
    snapshot(spark, rows).write.parquet(os.path.join(scratch_dir, "rfm_snapshot.parquet"))
    assert batch.final_summary(spark, scratch_dir).first().avg_spend == mean
    out = os.path.join(scratch_dir, "out")
    assert batch.batch_activity_report(spark, scratch_dir, out).count() == 2
    assert spark.read.parquet(os.path.join(out, "reports", "final_summary")).first().avg_spend == mean


def test_searches_follow_the_engine_that_runs_them(spark):
    labelled = spark.createDataFrame(
        [(12, "At Risk", "Ardenia", "Premium")], "customer_id long, segment string, country string, value_tier string"
    )
    searches = ["{", "[[]", "(", "(?P<a>1)", r"\p{N}", "(?<y>1)", "", None, "9"]
    views = spark.createDataFrame(
        [(i, None, None, None, s) for i, s in enumerate(searches)],
        "view_id long, segments array<string>, countries array<string>, tiers array<string>, search string",
    )
    shown = [r.shown for r in saved_view_coverage(labelled, views).orderBy("view_id").collect()]
    assert shown == [None, None, None, None, 1, 1, 1, 1, 0]
