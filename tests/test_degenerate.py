"""Empty inputs, single rows and odd measure texts give NULLs, not errors."""

from rfmlens.operators import clean, dashboard, reports
from rfmlens.plans.batch import label_batch
from rfmlens.plans.dashboard import load_dashboard
from tests.snapshots import snapshot


def empty_file(spark):
    return snapshot(spark, [(1, 1, 1, "1", "NULL")]).filter("false")


def test_empty_batch_summaries(spark):
    labelled = label_batch(clean.batch_rows(empty_file(spark)))
    summary = reports.final_summary(labelled).collect()
    assert len(summary) == 1
    row = summary[0]
    assert (row.customers, row.countries, row.loyal, row.at_risk, row.anomaly_count) == (0, 0, 0, 0, 0)
    assert row.avg_spend is None and row.anomaly_rate is None and row.top_segment is None
    audit = clean.cleaning_audit(empty_file(spark)).first()
    assert tuple(audit) == (0, 0, 0)


def test_empty_view_tables(spark):
    view = dashboard.default_view(load_dashboard(empty_file(spark)))
    kpi = dashboard.kpi_summary(view).collect()
    assert len(kpi) == 1 and kpi[0].customers == 0 and kpi[0].avg_spend is None
    assert kpi[0].anomaly_rate_pct is None
    bands = dashboard.activity_distribution_ordered(view).collect()
    assert [r.customers for r in bands] == [0, 0, 0, 0, 0]
    tiers = dashboard.value_tier_share(view).collect()
    assert [(r.customers, r.percentage) for r in tiers] == [(0, None)] * 4
    assert dashboard.monetary_histogram(view).count() == 0
    desc = dashboard.describe_measures(view).collect()
    assert sorted((r["measure"], r["count"], r["mean"]) for r in desc) == [
        ("frequency", 0, None), ("monetary", 0, None), ("recency", 0, None)
    ]
    rates = dashboard.loyalty_rates(view).first()
    assert rates.loyal_rate_pct is None and rates.growing_rate_pct is None


def test_measure_texts(spark):
    # Deliberately malformed measure texts, made up for the test.
    raw = snapshot(
        spark,
        [
            (1, "3.7", "NaN", " 12 ", "Promising"),
            (2, "-3.5", "1,234", "1e400", "Promising"),
            (3, "", "oops", "N/A", "Promising"),
            (4, "12.", ".5", "+7", "Promising"),
        ],
    )
    cast = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in clean.cast_measures(raw).collect()}
    assert cast == {1: (3, None, 12.0), 2: (-3, None, None), 3: (None, None, None), 4: (12, 0, 7.0)}
    coerced = {r.customer_id: r.recency for r in clean.coerce_measures(raw).collect()}
    assert coerced == {4: 12.0}


def test_single_value_histogram_has_one_bin(spark):
    raw = snapshot(spark, [(i, 10, 5, "250", "Promising") for i in range(5)])
    hist = dashboard.monetary_histogram(dashboard.default_view(load_dashboard(raw))).collect()
    assert [(r.bin, r.customers) for r in hist] == [(0, 5)]


def test_funnel_measures_against_first_stage_present(spark):
    raw = snapshot(
        spark,
        [(1, 10, 5, "250", "Promising"), (2, 10, 5, "250", "Promising"), (3, 10, 5, "250", "At Risk")],
    )
    funnel = dashboard.loyalty_funnel(dashboard.default_view(load_dashboard(raw))).collect()
    assert [(r.position, r.customers, r.pct_of_first) for r in funnel] == [(2, 2, 100.0), (3, 1, 50.0)]


def test_null_country_counts_in_batch_summary_only(spark):
    raw = snapshot(
        spark,
        [(1, 10, 5, "250", "Promising", None), (2, 10, 5, "250", "Promising", "Borvale")],
    )
    summary = reports.final_summary(label_batch(clean.batch_rows(raw))).first()
    assert summary.countries == 2
    view = dashboard.default_view(load_dashboard(raw))
    assert dashboard.kpi_summary(view).first().countries == 1
    assert [r.country for r in dashboard.top_countries(view).collect()] == ["Borvale"]
