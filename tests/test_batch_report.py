"""All reports of the batch job, the invoice log and the dashboard, against the single reports."""

import os

from rfmlens.operators.reports import report_cells
from rfmlens.plans import batch, dashboard, ledger
from tests.helpers import as_bag


def test_batch_job_stores_every_named_report(spark, data_root, scratch_dir):
    data_dir, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "out")
    customers = batch.batch_activity_report(spark, data_dir, out)
    assert spark.read.parquet(os.path.join(out, "customers")).count() == customers.count()
    names = set(os.listdir(os.path.join(out, "reports"))) - {"thresholds_rounded"}
    assert len(names) == 14
    for name in names:
        stored = spark.read.parquet(os.path.join(out, "reports", name))
        assert as_bag(stored.collect()) == as_bag(getattr(batch, name)(spark, data_dir).collect()), name


def test_report_cells_by_hand(spark):
    made_up = {
        "top": spark.createDataFrame([(1, 77, 2.5, None)], "position int, customer_id long, spend double, country string"),
        "anomaly_rate": spark.createDataFrame([(3,)], "total long"),
    }
    assert [tuple(r) for r in report_cells(made_up).collect()] == [
        ("top", "1", "customer_id", None, "77"),
        ("top", "1", "spend", 2.5, None),
        ("top", "1", "country", None, None),
        ("anomaly_rate", "", "total", 3.0, None),
    ]


def test_ledger_report_counts_every_scored_customer(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    cells = ledger.ledger_batch_report(spark, data_dir)
    scored = ledger.rfm_scores(spark, data_dir).count()
    sums = cells.filter("field IN ('customers', 'customer_count')").groupBy("report").sum("number").collect()
    whole = {r[0]: r[1] for r in sums}
    for name in ("segment_distribution", "activity_distribution", "anomaly_summary", "final_summary"):
        assert whole[name] == scored
    assert cells.select("report").distinct().count() == 13


def test_dashboard_report_holds_every_single_report(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    cells = dashboard.dashboard_report(spark, data_dir).collect()
    assert len({r[:3] for r in cells}) == len(cells)
    for name in ("kpi_summary", "loyalty_rates"):
        one = getattr(dashboard, name)(spark, data_dir).first().asDict()
        assert {r.field: r.number for r in cells if r.report == name} == one
    for name in ("preview_customers", "top_countries", "monetary_histogram", "loyalty_funnel", "describe_measures"):
        want = {}
        for row in getattr(dashboard, name)(spark, data_dir).collect():
            key, *fields = row.asDict().items()
            want |= {(str(key[1]), field): value for field, value in fields}
        got = {(r.item, r.field): r.text if r.number is None else r.number for r in cells if r.report == name}
        assert got == {k: str(v) if k[1] == "customer_id" else v for k, v in want.items()}
    view = dashboard.default_view(spark, data_dir)
    counted = {r.item: r.number for r in cells if r.report == "segment_distribution" and r.field == "customer_count"}
    assert counted == {r[0]: r[1] for r in view.groupBy("segment").count().collect()}
    flagged = view.filter("anomaly_flag <> 'NORMAL'").count()
    shown = [r for r in cells if r.report == "anomaly_report" and r.field == "flagged_total"]
    assert len(shown) == min(30, flagged) and {r.number for r in shown} == {flagged}
