"""Laws that hold for any input: counts add up, flags are unique, partitioning is irrelevant."""

import os

from pyspark.sql import functions as F

from rfmlens.operators import clean, reports
from rfmlens.plans import batch, dashboard
from rfmlens.plans.batch import label_batch
from tests.helpers import as_bag


def test_distributions_sum_to_batch_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = clean.batch_rows(batch.snapshot(spark, data_dir)).count()
    for name, col in [
        ("segment_distribution", "customer_count"),
        ("activity_distribution", "customers"),
        ("anomaly_summary", "customers"),
        ("anomaly_by_country", "customers"),
        ("activity_by_segment", "customers"),
    ]:
        total = getattr(batch, name)(spark, data_dir).agg(F.sum(col)).first()[0]
        assert total == rows, name


def test_one_flag_per_row(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    flags = batch.anomaly_flag(spark, data_dir)
    assert flags.filter(F.col("anomaly_flag").isNull()).count() == 0
    assert flags.count() == clean.batch_rows(batch.snapshot(spark, data_dir)).count()


def test_repartitioning_changes_nothing(spark, data_root):
    raw = batch.snapshot(spark, os.path.join(data_root, "odd"))
    one = reports.anomaly_by_country(label_batch(clean.batch_rows(raw.coalesce(1))))
    many = reports.anomaly_by_country(label_batch(clean.batch_rows(raw.repartition(13))))
    assert as_bag(one.collect()) == as_bag(many.collect())


def test_view_laws(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    view_rows = dashboard.default_view(spark, data_dir).count()
    assert dashboard.tier_by_loyalty(spark, data_dir).agg(F.sum("customers")).first()[0] == view_rows
    hist = dashboard.monetary_histogram(spark, data_dir).agg(F.sum("customers")).first()[0]
    below = dashboard.default_view(spark, data_dir).filter(F.col("monetary") < 5000).count()
    assert hist == below
    cov = dashboard.selection_coverage(spark, data_dir).first()
    assert cov.shown <= cov.total == dashboard.dashboard_table(spark, data_dir).count()
