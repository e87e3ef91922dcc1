"""Checks on the customer file itself: quarantined rows and repeated customers."""

from pyspark.sql import DataFrame, SparkSession

from rfmlens.operators import clean
from rfmlens.sources.files import write_table
from rfmlens.sources.tables import fresh_output_dir, read_table


def invalid_snapshot_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows a cleaning rule removes or nulls, with the reason, written as a table to ``out_dir``."""
    found = clean.invalid_snapshot_rows(read_table(spark, data_dir, "rfm_snapshot"))
    return write_table(found, out_dir or fresh_output_dir(spark, "invalid_snapshot_rows"))


def preview_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the customer file as exported."""
    return clean.preview_raw_customers(read_table(spark, data_dir, "rfm_snapshot"))


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers occurring in more than one row of the customer file."""
    return clean.duplicate_customer_ids(read_table(spark, data_dir, "rfm_snapshot"))
