"""Streaming jobs: the final state equals the batch result, across a stop and restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rfmlens.operators.clean import drop_invalid_segments
from rfmlens.operators.derive import derive_rfm_snapshot
from rfmlens.streaming.rfm_measures import line_stream, read_rfm_measures, start_rfm_measures_stream
from rfmlens.streaming.segment_counts import (
    read_segment_counts,
    snapshot_stream,
    start_segment_counts_stream,
)
from tests.helpers import as_bag
from tests.snapshots import snapshot

LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, unit_price double, "
    "invoice_ts timestamp_ntz, customer_id bigint, country string, loaded_at timestamp_ntz"
)


def ts(day, hour=0):
    return dt.datetime(2026, 1, 1) + dt.timedelta(days=day, hours=hour)


def made_up_lines():
    """Invoice lines invented for the test: late lines, exact copies, a split invoice."""
    return [
        # batch 1
        ("100", "10001", "Mug", 2, 3.5, ts(0), 1, "Ardenia", ts(0, 1)),
        ("100", "10002", "Card", 1, 1.25, ts(0), 1, "Ardenia", ts(0, 1)),
        ("101", "10001", "Mug", 1, 3.5, ts(1), 2, "Borvale", ts(1, 1)),
        ("102", "SHIP", None, 1, 5.0, ts(1), None, "Ardenia", ts(1, 2)),
        # batch 2: exact copy of a batch-1 line, a cancellation, a late invoice
        ("100", "10002", "Card", 1, 1.25, ts(0), 1, "Ardenia", ts(0, 1)),
        ("C103", "10001", "Mug", -1, 3.5, ts(2), 1, "Ardenia", ts(2, 1)),
        ("104", "10003", "Lamp", 1, 20.0, ts(3), 1, "Borvale", ts(20)),
        ("104", "10003", "Lamp", 1, 20.0, ts(3), 1, "Borvale", ts(20)),
        # batch 3, after the restart: the rest of invoice 104 and a new customer
        ("104", "10004", "Shade", 2, None, ts(3), 1, "Borvale", ts(20)),
        ("105", "10001", "Mug", 3, 3.5, ts(30), 3, "Cestrany", ts(30, 1)),
    ]


def test_rfm_measures_stream_equals_batch(spark, scratch_dir):
    lines = made_up_lines()
    chunks = [lines[:4], lines[4:8], lines[8:]]
    feed, out, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "out", "ckpt"))
    schema = spark.createDataFrame([], LINE_SCHEMA).schema

    def start():
        return start_rfm_measures_stream(line_stream(spark, feed, schema), out, ckpt)

    query = None
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, LINE_SCHEMA).write.mode("append").parquet(feed)
        if query is None:
            query = start()
        query.processAllAvailable()
        if i == 1:
            query.stop()
            query = None
    query.stop()

    got = read_rfm_measures(spark, out)
    want = derive_rfm_snapshot(spark.createDataFrame(lines, LINE_SCHEMA))
    assert as_bag(got.collect()) == as_bag(want.collect())
    one = got.filter(F.col("customer_id") == 1).first()
    # 2 x 3.5 + 1.25 on invoice 100, -3.5 cancelled, one 20.0 lamp (copy dropped), no price on the shade.
    assert (one.frequency, one.monetary, one.country) == (2, 24.75, "Ardenia")


def test_segment_counts_stream_equals_batch(spark, scratch_dir, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "rfm_snapshot.parquet"))
    feed, out, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "out", "ckpt"))
    query = None
    for i, (lo, hi) in enumerate([(0, 400), (400, 800), (800, 10**9)]):
        rows.filter((F.col("_c0") >= lo) & (F.col("_c0") < hi)).write.mode("append").parquet(feed)
        if query is None:
            query = start_segment_counts_stream(snapshot_stream(spark, feed, rows.schema), out, ckpt)
        query.processAllAvailable()
        if i == 0:
            query.stop()
            query = None
    query.stop()
    want = drop_invalid_segments(rows).groupBy("segment").count()
    assert as_bag(read_segment_counts(spark, out).collect()) == as_bag(want.collect())


def test_segment_counts_of_made_up_rows(spark, scratch_dir):
    raw = snapshot(spark, [(1, 1, 1, "1", "At Risk"), (2, 1, 1, "1", "NULL"), (3, 1, 1, "1", " At Risk")])
    feed, out, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "out", "ckpt"))
    raw.write.parquet(feed)
    query = start_segment_counts_stream(snapshot_stream(spark, feed, raw.schema), out, ckpt)
    query.processAllAvailable()
    query.stop()
    assert sorted(map(tuple, read_segment_counts(spark, out).collect())) == [(" At Risk", 1), ("At Risk", 1)]


def test_replayed_batch_counts_once(spark, scratch_dir):
    from rfmlens.streaming.rfm_measures import _merge_batch

    lines = spark.createDataFrame(made_up_lines(), LINE_SCHEMA).dropDuplicates()
    out = os.path.join(scratch_dir, "out")
    merge = _merge_batch(out)
    merge(lines, 0)
    merge(lines, 0)  # the same micro-batch again, as after a failure before the checkpoint
    want = derive_rfm_snapshot(spark.createDataFrame(made_up_lines(), LINE_SCHEMA))
    assert as_bag(read_rfm_measures(spark, out).collect()) == as_bag(want.collect())


def test_lines_seen_are_kept_on_disk_and_copies_found_in_any_order(spark, scratch_dir):
    """Made-up deliveries: copies within a batch, copies of older batches, and older lines arriving last."""
    lines = made_up_lines()
    chunks = [lines[6:] + lines[:1], lines[:7], lines[2:9]]
    feed, out, ckpt = (os.path.join(scratch_dir, n) for n in ("feed", "out", "ckpt"))
    query = start_rfm_measures_stream(line_stream(spark, _stored(spark, chunks[0], feed), LINE_SCHEMA), out, ckpt)
    query.processAllAvailable()
    for chunk in chunks[1:]:
        _stored(spark, chunk, feed)
        query.processAllAvailable()
    kept_in_memory = [p["stateOperators"] for p in query.recentProgress]
    query.stop()
    want = derive_rfm_snapshot(spark.createDataFrame(lines, LINE_SCHEMA))
    assert as_bag(read_rfm_measures(spark, out).collect()) == as_bag(want.collect())
    assert not any(kept_in_memory)


def _stored(spark, lines, feed):
    spark.createDataFrame(lines, LINE_SCHEMA).write.mode("append").parquet(feed)
    return feed
