"""The batch report: clean and type the customer file, label and flag every customer, report.

Each query function takes a session and the folder holding the input tables and returns a
lazy DataFrame. ``batch_activity_report`` stores the labelled table once and writes every
report from it; run ``python -m rfmlens.plans.batch <data_dir> [<out_dir>]`` to print them all.
"""

import os
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.operators import anomaly, classify, clean, reports
from rfmlens.sources.files import write_table
from rfmlens.sources.tables import fresh_output_dir, read_table

BATCH_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "group_rfm",
    "country",
    "segment",
    "activity_window",
    "value_tier",
    "loyalty_pattern",
    "anomaly_flag",
)


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer file as exported (measures as text)."""
    return read_table(spark, data_dir, "rfm_snapshot")


def label_batch(rows: DataFrame) -> DataFrame:
    """Batch rows with recency band, value tier, loyalty stage and anomaly flag.

    Thresholds are taken over all the given rows before anything is filtered.
    """
    labelled = (
        rows.transform(classify.with_activity_window)
        .transform(classify.with_value_tier)
        .transform(classify.with_loyalty_pattern)
    )
    return anomaly.with_anomaly_flag(labelled, anomaly.anomaly_thresholds(rows))


def batch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled batch table behind every batch report."""
    return label_batch(clean.batch_rows(snapshot(spark, data_dir)))


@dataclass
class BatchReport:
    """The stored labelled customers and every stored report of the batch job, by name."""

    customers: DataFrame
    reports: dict[str, DataFrame]


def customer_reports(labelled: DataFrame) -> dict[str, DataFrame]:
    """Every report over one table of labelled customers, by name."""
    return {
        "segment_distribution": reports.segment_distribution(labelled),
        "activity_distribution": reports.activity_distribution(labelled),
        "top_customers_by_frequency": reports.top_customers_by_frequency(labelled),
        "top_customers_by_monetary": reports.top_customers_by_monetary(labelled),
        "country_profile": reports.country_profile(labelled),
        "rfm_group_profile": reports.rfm_group_profile(labelled),
        "value_tier_profile": reports.value_tier_profile(labelled),
        "loyalty_profile": reports.loyalty_profile(labelled),
        "anomaly_thresholds": anomaly.anomaly_thresholds(labelled),
        "anomaly_summary": reports.anomaly_summary(labelled),
        "anomaly_rate": anomaly.anomaly_rate(labelled),
        "anomaly_report": anomaly.anomaly_report(labelled),
        "final_summary": reports.final_summary(labelled),
    }


def write_batch_report(raw: DataFrame, out_dir: str) -> BatchReport:
    """Labels the customer file once, stores it as ``customers`` and each report as ``reports/<name>``."""
    customers = write_table(label_batch(clean.batch_rows(raw)), os.path.join(out_dir, "customers"))
    found = {"cleaning_audit": clean.cleaning_audit(raw)} | customer_reports(customers)
    thresholds = [F.round(c, 1).alias(c) for c in ("freq_threshold", "low_spend_threshold")]
    found["thresholds_rounded"] = found["anomaly_thresholds"].select(*thresholds)
    # Reports have few rows, so one file each keeps their order.
    stored = {name: write_table(r.coalesce(1), os.path.join(out_dir, "reports", name)) for name, r in found.items()}
    return BatchReport(customers=customers.select(*BATCH_COLUMNS), reports=stored)


def batch_activity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch job's labelled customers; they and all reports are stored under ``out_dir``.

    By default that is a new folder ``rfmlens/batch_activity_report/<id>`` in the shared folder.
    """
    out_dir = out_dir or fresh_output_dir(spark, "batch_activity_report")
    return write_batch_report(snapshot(spark, data_dir), out_dir).customers


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the batch segment filter."""
    return clean.cleaning_audit(snapshot(spark, data_dir))


def drop_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer file without its unnamed row index."""
    return clean.drop_index_column(snapshot(spark, data_dir))


def drop_invalid_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose segment is present and not the text NULL."""
    return clean.drop_invalid_segments(snapshot(spark, data_dir))


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer file typed leniently, every row kept."""
    return clean.cast_measures(snapshot(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's name and type."""
    return clean.dataset_overview(clean.drop_index_column(snapshot(spark, data_dir)))


def activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch customer's recency band."""
    rows = clean.batch_rows(snapshot(spark, data_dir))
    return classify.with_activity_window(rows).select("customer_id", "recency", "activity_window")


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch customer's spend tier."""
    rows = clean.batch_rows(snapshot(spark, data_dir))
    return classify.with_value_tier(rows).select("customer_id", "monetary", "value_tier")


def loyalty_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch customer's loyalty stage."""
    rows = clean.batch_rows(snapshot(spark, data_dir))
    return classify.with_loyalty_pattern(rows).select("customer_id", "segment", "loyalty_pattern")


def anomaly_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population statistics and both anomaly thresholds over batch rows."""
    return anomaly.anomaly_thresholds(clean.batch_rows(snapshot(spark, data_dir)))


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch customer's anomaly flag."""
    return batch_customers(spark, data_dir).select(
        "customer_id", "recency", "frequency", "monetary", "anomaly_flag"
    )


def flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch customers with an anomaly flag other than NORMAL."""
    return anomaly.flagged_customers(batch_customers(spark, data_dir)).select(
        "customer_id", "recency", "frequency", "monetary", "country", "segment", "anomaly_flag"
    )


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged, total and flagged percentage."""
    return anomaly.anomaly_rate(batch_customers(spark, data_dir))


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first fifteen flagged customers by flag text."""
    return anomaly.anomaly_report(batch_customers(spark, data_dir))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per anomaly flag with shares."""
    return reports.anomaly_summary(batch_customers(spark, data_dir))


def anomaly_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (country, flag) with the country's flagged share."""
    return reports.anomaly_by_country(batch_customers(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment with shares."""
    return reports.segment_distribution(clean.batch_rows(snapshot(spark, data_dir)))


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per recency band."""
    rows = clean.batch_rows(snapshot(spark, data_dir))
    return reports.activity_distribution(classify.with_activity_window(rows))


def activity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (segment, recency band) with the band's share of the segment."""
    rows = clean.batch_rows(snapshot(spark, data_dir))
    return reports.activity_by_segment(classify.with_activity_window(rows))


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with most batch customers."""
    return reports.country_profile(clean.batch_rows(snapshot(spark, data_dir)))


def rfm_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common RFM score groups."""
    return reports.rfm_group_profile(clean.batch_rows(snapshot(spark, data_dir)))


def value_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, mean frequency and spend per batch tier."""
    rows = clean.batch_rows(snapshot(spark, data_dir))
    return reports.value_tier_profile(classify.with_value_tier(rows))


def loyalty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean spend per loyalty stage."""
    rows = clean.batch_rows(snapshot(spark, data_dir))
    return reports.loyalty_profile(classify.with_loyalty_pattern(rows))


def top_customers_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent batch buyers."""
    return reports.top_customers_by_frequency(clean.batch_rows(snapshot(spark, data_dir)))


def top_customers_by_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-spending batch customers."""
    return reports.top_customers_by_monetary(clean.batch_rows(snapshot(spark, data_dir)))


def final_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch report's one-row summary."""
    return reports.final_summary(batch_customers(spark, data_dir))


def main(argv: list[str]) -> None:
    """Stores and prints every batch report for the customer file in ``argv[0]``."""
    spark = SparkSession.builder.appName("rfmlens-batch-report").getOrCreate()
    out_dir = argv[1] if len(argv) > 1 else fresh_output_dir(spark, "batch_activity_report")
    built = write_batch_report(snapshot(spark, argv[0]), out_dir)
    for name, frame in built.reports.items():
        print(f"== {name}")
        frame.show(20, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
