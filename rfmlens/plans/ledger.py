"""Jobs over the raw invoice log: customer measures, scores, forecasts, quality checks and counts."""

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.operators import (
    anomaly,
    baskets,
    cancellations,
    churn,
    clean,
    clusters,
    derive,
    habits,
    history,
    lifetime,
    quality,
    reports,
)
from rfmlens.plans.batch import BATCH_COLUMNS, customer_reports, label_batch
from rfmlens.sources.files import write_table
from rfmlens.sources.tables import fresh_output_dir, read_table

# First days of quarters at which customers are scored to follow their moves between segments.
SCORE_DATES = [dt.date(2025 + q // 4, 1 + q % 4 * 3, 1) for q in range(1, 9)]
# A past date to test the forecast on, and today.
CHURN_DATES = (dt.date(2026, 10, 1), dt.date(2027, 1, 1))
VALUE_DATES = (dt.date(2026, 1, 1), dt.date(2027, 1, 1))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice log."""
    return read_table(spark, data_dir, "order_lines")


def derive_rfm_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-customer measures from the invoice log, written as a customer table to ``out_dir``.

    Scoring and flagging read the written table twice (once for cut points or thresholds,
    once for the rows), so the invoice log is scanned and shuffled only once.
    """
    measures = derive.derive_rfm_snapshot(order_lines(spark, data_dir))
    return write_table(measures, out_dir or fresh_output_dir(spark, "derive_rfm_snapshot"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile ranks, group codes and segments of customers derived from the log."""
    return derive.rfm_scores(derive_rfm_snapshot(spark, data_dir))


def ledger_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived customers counted per anomaly flag, with shares."""
    flagged = anomaly.with_anomaly_flag(derive_rfm_snapshot(spark, data_dir))
    return reports.anomaly_summary(flagged)


def order_lines_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines failing each quality check; the failing lines are written as a table to ``out_dir``."""
    quarantined = quality.quarantine_lines(order_lines(spark, data_dir))
    stored = write_table(quarantined, out_dir or fresh_output_dir(spark, "order_lines_quarantine"))
    return quality.line_check_counts(stored)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and estimated distinct customers per delivery country."""
    return quality.approx_distinct_customers(order_lines(spark, data_dir))


def ledger_customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored from the log, labelled and flagged under the batch rules.

    This is the batch report's labelled table rebuilt from fresh transactions instead of
    an exported customer file, so every batch report can run on it.
    """
    labelled = label_batch(derive.rfm_scores(derive_rfm_snapshot(spark, data_dir)))
    return labelled.select(*BATCH_COLUMNS)


def ledger_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch report over customers scored from the log, one row per report cell."""
    scored = label_batch(derive.rfm_scores(derive_rfm_snapshot(spark, data_dir)))
    labelled = write_table(scored, fresh_output_dir(spark, "ledger_batch_report"))
    return reports.report_cells(customer_reports(labelled))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers still buying in each later month."""
    return habits.cohort_retention(order_lines(spark, data_dir))


def peak_activity_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase invoices and buying customers per weekday and hour."""
    return habits.peak_activity_hours(order_lines(spark, data_dir))


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the exported segment and ranks against those recomputed from the log."""
    scored = derive.rfm_scores(derive_rfm_snapshot(spark, data_dir))
    return habits.segment_drift(read_table(spark, data_dir, "rfm_snapshot"), scored)


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying customers, purchase invoices and revenue per calendar month."""
    return derive.monthly_activity(order_lines(spark, data_dir))


def segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the customer file's segments compare with segments recomputed from the log."""
    exported = clean.batch_rows(read_table(spark, data_dir, "rfm_snapshot"))
    derived = derive.rfm_scores(derive_rfm_snapshot(spark, data_dir))
    return derive.segment_agreement(exported, derived)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per move between segments from one quarter to the next."""
    return history.segment_migration(_segments_at(order_lines(spark, data_dir), SCORE_DATES))


def _segments_at(lines: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Segments at each date; the measures are stored, as cut points and scores both read them."""
    measures = history.measures_at(lines, dates)
    return history.segments_at(write_table(measures, fresh_output_dir(lines.sparkSession, "measures_at")))


def spend_by_segment_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each segment buys per quarter, by the segment held when the quarter began."""
    lines = order_lines(spark, data_dir)
    quarters = lines.filter("customer_id IS NOT NULL").select(F.trunc(F.to_date("invoice_ts"), "quarter").alias("day"))
    # One row per quarter of the log.
    dates = sorted(row.day for row in quarters.distinct().collect())
    if not dates:
        return history.spend_by_segment(lines, history.segments_at(history.measures_at(lines, SCORE_DATES)))
    return history.spend_by_segment(lines, _segments_at(lines, dates))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that many invoices hold, with support, confidence and lift."""
    items = baskets.basket_items(order_lines(spark, data_dir))
    return baskets.products_bought_together(write_table(items, fresh_output_dir(spark, "basket_items")))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancelled unit with the purchase it reverses."""
    return cancellations.match_cancellations(order_lines(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four groups of customers with similar recency, frequency and spend."""
    buyers = derive_rfm_snapshot(spark, data_dir).filter("frequency >= 1")
    points = write_table(clusters.standard_points(buyers), fresh_output_dir(spark, "customer_points"))
    return clusters.customer_clusters(points)


def churn_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each customer's chance to stop buying for 90 days, at a past date and today.

    The scores are stored in ``out_dir`` as ``scores``, and beside them, as ``quality``, how good
    they were at the past date.
    """
    out_dir = out_dir or fresh_output_dir(spark, "churn_prediction")
    starts = {day: churn.window_starts(day) for day in CHURN_DATES}
    measures = history.measures_at(order_lines(spark, data_dir), [d for series in starts.values() for d in series])
    measures = write_table(measures, os.path.join(out_dir, "measures"))
    scored = None
    for as_of, series in starts.items():
        habits_then = churn.purchase_habits(measures.filter(F.col("as_of").isin(series)))
        one = churn.churn_scores(habits_then, as_of)
        if as_of == CHURN_DATES[-1]:  # its window is not over yet
            one = one.withColumn("churned", F.lit(None).cast("boolean"))
        scored = one if scored is None else scored.unionAll(one)
    scores = write_table(scored, os.path.join(out_dir, "scores"))
    write_table(churn.churn_quality(scores, CHURN_DATES[:-1]), os.path.join(out_dir, "quality"))
    return scores.select("as_of", "customer_id", "churn_probability", "churned")


def churn_forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the churn forecast did at the past date, against ranking customers by purchases."""
    out_dir = fresh_output_dir(spark, "churn_forecast_quality")
    churn_prediction(spark, data_dir, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "quality"))


def customer_lifetime_value(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Invoices and revenue expected of each customer in the year from a past date, and from today.

    The forecasts are stored in ``out_dir`` as ``forecasts``, and beside them, as ``quality``, how
    good they were for the past year.
    """
    out_dir = out_dir or fresh_output_dir(spark, "customer_lifetime_value")
    lines = order_lines(spark, data_dir)
    customers = lifetime.with_pattern(history.measures_at(lines, VALUE_DATES))
    customers = write_table(customers, os.path.join(out_dir, "customers"))
    found = None
    for as_of in VALUE_DATES:
        then = customers.filter(F.col("as_of") == F.lit(as_of))
        patterns = write_table(lifetime.purchase_patterns(then), os.path.join(out_dir, "patterns", as_of.isoformat()))
        one = lifetime.forecast(then, patterns, lifetime.fit_rates(patterns))
        actual = [F.lit(None).cast(kind).alias(name) for name, kind in (("actual_invoices", "long"), ("actual_revenue", "double"))]
        if as_of != VALUE_DATES[-1]:  # that year has only begun
            one = one.join(lifetime.purchases_from(lines, as_of), "customer_id", "left")
            actual = [F.coalesce(name, F.lit(0)).alias(name) for name in ("actual_invoices", "actual_revenue")]
        one = one.select("as_of", "customer_id", "expected_invoices", "expected_revenue", *actual, "frequency", "monetary")
        found = one if found is None else found.unionAll(one)
    stored = write_table(found, os.path.join(out_dir, "forecasts"))
    write_table(lifetime.forecast_quality(stored), os.path.join(out_dir, "quality"))
    return stored.drop("frequency", "monetary")


def lifetime_value_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good the yearly forecasts were for the past year, against simple rules."""
    out_dir = fresh_output_dir(spark, "lifetime_value_quality")
    customer_lifetime_value(spark, data_dir, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "quality"))
