"""Band edges, tier edges, rule precedence and both conventions, on hand-labelled rows."""

import pytest
from pyspark.sql import functions as F

from rfmlens.operators import anomaly, classify, clean
from tests.snapshots import snapshot

# Made-up boundary rows, labelled by hand from the rules.
# id, recency, frequency, monetary, segment,
# batch band, dashboard band, batch tier, dashboard tier, stage, flag
EDGES = [
    (1, 0, 5, "199.99", "Loyal Customers", "Very Recent (0-30d)", None, "Low Value", "Low Value", "Loyal", "NORMAL"),
    (2, 30, 5, "200", "Potential Loyalist", "Very Recent (0-30d)", "Very Recent (0-30d)", "Mid Value", "Low Value", "Growing", "NORMAL"),
    (3, 31, 5, "1000", "New Customers", "Recent (31-90d)", "Recent (31-90d)", "High Value", "Mid Value", "Growing", "NORMAL"),
    (4, 90, 101, "0", "Promising", "Recent (31-90d)", "Recent (31-90d)", "Low Value", "Low Value", "Growing", "SUSPICIOUS - High Freq Low Spend"),
    (5, 91, 100, "0", "At Risk", "Moderate (91-180d)", "Moderate (91-180d)", "Low Value", "Low Value", "At Risk", "ALERT - Zero Spend"),
    (6, 180, 5, "5000.01", "About To Sleep", "Moderate (91-180d)", "Moderate (91-180d)", "Premium", "Premium", "At Risk", "NORMAL"),
    (7, 181, 5, "5000", "Need Attention", "Inactive (181-270d)", "Inactive (181-270d)", "Premium", "High Value", "At Risk", "NORMAL"),
    (8, 270, 5, "5000.01", "Champion", "Inactive (181-270d)", "Inactive (181-270d)", "Premium", "Premium", "Lost", "ALERT - High Value Going Inactive"),
    (9, 271, 5, "-1", "Recent High Spender", "Dormant (270d+)", "Dormant (270d+)", "Low Value", None, "Lost", "NORMAL"),
    (10, 300, 2, "10", "Lost Lowest", "Dormant (270d+)", "Dormant (270d+)", "Low Value", "Low Value", "Lost", "NORMAL"),
    (11, 301, 2, "0", "Lost Lowest", "Dormant (270d+)", "Dormant (270d+)", "Low Value", "Low Value", "Lost", "HIGH RISK - Churned"),
    (12, 999, 2, "999999", "Lost Lowest", "Dormant (270d+)", "Dormant (270d+)", "Premium", "Premium", "Lost", "HIGH RISK - Churned"),
    (13, 1000, 3, "1000000", "Unlisted", "Dormant (270d+)", None, "Premium", None, "Lost", "ALERT - High Value Going Inactive"),
    (14, 10, 101, "50", "Promising", "Very Recent (0-30d)", "Very Recent (0-30d)", "Low Value", "Low Value", "Growing", "NORMAL"),
    (15, None, None, None, "Promising", "Dormant (270d+)", None, "Low Value", None, "Growing", "NORMAL"),
]


@pytest.fixture()
def raw(spark):
    return snapshot(spark, [(r[0], r[1], r[2], r[3], r[4]) for r in EDGES])


@pytest.fixture()
def fixed_thresholds(spark):
    return spark.createDataFrame([(100.0, 50.0)], "freq_threshold double, low_spend_threshold double")


def test_batch_convention(raw, fixed_thresholds):
    rows = clean.batch_rows(raw)
    labelled = (
        rows.transform(classify.with_activity_window)
        .transform(classify.with_value_tier)
        .transform(classify.with_loyalty_pattern)
    )
    flagged = anomaly.with_anomaly_flag(labelled, fixed_thresholds)
    got = {
        r.customer_id: (r.activity_window, r.value_tier, r.loyalty_pattern, r.anomaly_flag)
        for r in flagged.collect()
    }
    want = {r[0]: (r[5], r[7], r[9], r[10]) for r in EDGES}
    assert got == want


def test_dashboard_convention(raw, fixed_thresholds):
    rows = clean.coerce_measures(raw)
    labelled = (
        rows.transform(classify.with_activity_window_bounded)
        .transform(classify.with_value_tier_bounded)
        .transform(classify.with_loyalty_pattern)
    )
    flagged = anomaly.with_anomaly_flag(labelled, fixed_thresholds)
    got = {
        r.customer_id: (r.activity_window, r.value_tier, r.loyalty_pattern, r.anomaly_flag)
        for r in flagged.collect()
    }
    # Row 15 has no measures and is dropped by the dashboard's cleaning.
    want = {r[0]: (r[6], r[8], r[9], r[10]) for r in EDGES if r[0] != 15}
    assert got == want


def test_default_view_keeps_rows_with_a_tier(raw):
    from rfmlens.operators.dashboard import default_view
    from rfmlens.plans.dashboard import load_dashboard

    view = default_view(load_dashboard(raw))
    assert sorted(r.customer_id for r in view.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 14]


def test_severity_labels(spark):
    from rfmlens.functions.labels import anomaly_severity

    flags = spark.createDataFrame(
        [(f,) for f in ("HIGH RISK - Churned", "SUSPICIOUS - High Freq Low Spend",
                        "ALERT - High Value Going Inactive", "ALERT - Zero Spend", "NORMAL")],
        "anomaly_flag string",
    )
    got = [r[0] for r in flags.select(anomaly_severity(F.col("anomaly_flag"))).collect()]
    assert got == ["high", "medium", "medium", "medium", "ok"]


def test_loyalty_is_exact_text(spark):
    from rfmlens.functions.labels import loyalty_pattern

    segs = spark.createDataFrame(
        [(" At Risk",), ("loyal customers",), ("Champion ",), (None,), ("Need Attention",)],
        "segment string",
    )
    got = [r[0] for r in segs.select(loyalty_pattern(F.col("segment"))).collect()]
    assert got == ["Lost", "Lost", "Lost", "Lost", "At Risk"]


def test_prepare_gives_both_conventions(raw):
    from rfmlens.plans.prepare import prepare

    batch_rows = prepare(raw, "batch").collect()
    board_rows = prepare(raw, "dashboard").collect()
    assert len(batch_rows) == 15 and len(board_rows) == 14
    assert set(prepare(raw).columns) >= set(prepare(raw, "dashboard").columns) - {"recency"}
    with pytest.raises(ValueError):
        prepare(raw, "pandas")
