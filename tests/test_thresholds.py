"""Thresholds use the sample deviation; flags are fixed before any filter."""

import math

from pyspark.sql import functions as F

from rfmlens.operators import anomaly, clean, dashboard
from rfmlens.plans.batch import label_batch
from rfmlens.plans.dashboard import load_dashboard
from tests.snapshots import snapshot


def outlier_file(spark):
    rows = [(i, 10, 5, "1000", "Promising") for i in range(1, 10)]
    rows.append((10, 10, 105, "100", "Promising"))
    return snapshot(spark, rows)


def test_sample_not_population_deviation(spark):
    thr = anomaly.anomaly_thresholds(clean.batch_rows(outlier_file(spark))).first()
    assert math.isclose(thr.freq_threshold, 15 + 2 * math.sqrt(1000), rel_tol=1e-12)
    assert math.isclose(thr.low_spend_threshold, 910 - math.sqrt(81000), rel_tol=1e-12)


def test_only_the_outlier_is_suspicious_even_after_filtering(spark):
    labelled = label_batch(clean.batch_rows(outlier_file(spark)))
    flagged = [r.customer_id for r in labelled.filter(F.col("anomaly_flag") != "NORMAL").collect()]
    assert flagged == [10]
    board = load_dashboard(outlier_file(spark))
    alone = dashboard.search_customers(dashboard.default_view(board), "^10$").collect()
    assert [(r.customer_id, r.anomaly_flag) for r in alone] == [(10, "SUSPICIOUS - High Freq Low Spend")]


def test_one_row_has_null_thresholds_and_rule_two_never_fires(spark):
    raw = snapshot(spark, [(1, 400, 1, "0", "Promising")])
    rows = clean.batch_rows(raw)
    thr = anomaly.anomaly_thresholds(rows).first()
    assert thr.sd_frequency is None and thr.freq_threshold is None
    assert thr.mean_frequency == 1.0
    flag = label_batch(rows).first().anomaly_flag
    assert flag == "HIGH RISK - Churned"
