"""Plan shape: filters reach the scan, no Python on customer rows, bounded windows."""

import os
import re

from rfmlens.plans import batch, dashboard, ledger, saved


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_filter_and_columns_reach_the_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    text = plan_text(batch.segment_distribution(spark, data_dir))
    assert "PushedFilters: [IsNotNull(segment)" in text
    assert "ReadSchema: struct<segment:string>" in text


def test_no_python_in_customer_row_plans(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for query in (batch.final_summary, batch.anomaly_report, dashboard.kpi_summary,
                  dashboard.describe_measures, ledger.rfm_scores, saved.saved_view_kpis):
        text = plan_text(query(spark, data_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, query.__name__


def test_invoice_work_is_spread_over_invoices(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    from rfmlens.operators.derive import derive_rfm_snapshot

    text = plan_text(derive_rfm_snapshot(ledger.order_lines(spark, data_dir)))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert any("customer_id" in k and "invoice_no" in k for k in keys)
    assert "SortAggregate" not in text


def test_thresholds_are_one_reused_subquery(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    flagged = batch.anomaly_flag(spark, data_dir)
    flagged.collect()
    final = plan_text(flagged).split("== Initial Plan ==")[0]
    assert len(set(re.findall(r"Subquery subquery#(\d+)", final))) == 1
    assert "ReusedSubquery" in final
    assert "Join" not in final


def test_unused_flags_cost_no_extra_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    text = plan_text(dashboard.top_countries(spark, data_dir))
    assert text.count("FileScan") == 1 and "ubquery" not in text


def test_no_cartesian_products(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    queries = [
        batch.final_summary, batch.anomaly_report, batch.anomaly_by_country, batch.segment_distribution,
        dashboard.kpi_summary, dashboard.describe_measures, dashboard.monetary_histogram,
        dashboard.value_tier_share, dashboard.loyalty_funnel, dashboard.selection_coverage,
        saved.saved_view_kpis, saved.saved_view_coverage, ledger.rfm_scores,
    ]
    for query in queries:
        text = plan_text(query(spark, data_dir))
        assert "CartesianProduct" not in text, query.__name__
        for line in text.splitlines():
            if "BroadcastNestedLoopJoin" in line:
                # A join without a condition prints as "...NestedLoopJoin BuildRight, Inner".
                assert re.search(r"NestedLoopJoin \w+, \w+, \S", line), (query.__name__, line)
