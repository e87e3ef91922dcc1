"""Open-ended queries: exact sample sizes, reproducibility, and approximation bounds."""

import os
from collections import Counter

from pyspark.sql import functions as F

from rfmlens.operators import dashboard as board
from rfmlens.plans import dashboard, ledger
from tests.snapshots import snapshot


def test_samples_have_exact_size_and_come_from_the_view(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    view = dashboard.default_view(spark, data_dir)
    n = view.count()
    bubble = dashboard.sample_customers_bubble(spark, data_dir)
    cols = list(bubble.columns)
    picked = Counter(tuple(r) for r in bubble.collect())
    assert sum(picked.values()) == min(500, n)
    available = Counter(tuple(r) for r in view.select(*cols).collect())
    assert all(available[row] >= m for row, m in picked.items())


def test_samples_ignore_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    view = dashboard.default_view(spark, data_dir)
    cols = ["customer_id", "recency", "frequency", "monetary", "anomaly_flag"]
    a = board.sample_customers(view.coalesce(1), 600, 1, cols).collect()
    b = board.sample_customers(view.repartition(11), 600, 1, cols).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = board.sample_customers(view, 600, 2, cols).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_small_view_returns_every_row(spark):
    raw = snapshot(spark, [(i, 10, 5, "250", "Promising") for i in range(7)] + [(1, 10, 5, "250", "Promising")])
    from rfmlens.plans.dashboard import load_dashboard

    view = board.default_view(load_dashboard(raw))
    got = board.sample_customers(view, 500, 42, ["customer_id"]).collect()
    assert sorted(r.customer_id for r in got) == [0, 1, 1, 2, 3, 4, 5, 6]


def test_approx_distinct_customers_within_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = ledger.order_lines(spark, data_dir)
    exact = {
        r.country: (r.lines, r.customers)
        for r in lines.groupBy("country")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers"))
        .collect()
    }
    got = ledger.approx_distinct_customers(spark, data_dir).collect()
    assert {r.country for r in got} == set(exact)
    for r in got:
        lines_n, customers = exact[r.country]
        assert r.lines == lines_n
        assert abs(r.approx_customers - customers) <= max(2, 0.05 * customers)


def test_approx_quartiles_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    view = dashboard.default_view(spark, data_dir)
    values = {m: sorted(r[0] for r in view.select(m).collect()) for m in ("frequency", "recency", "monetary")}
    for row in dashboard.describe_measures_approx(spark, data_dir).collect():
        xs = values[row["measure"]]
        n = len(xs)
        assert row["count"] == n
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert q in xs
            below = sum(1 for x in xs if x < q)
            at_or_below = sum(1 for x in xs if x <= q)
            assert below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n
