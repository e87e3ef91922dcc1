"""Jobs over a generic orders / customer / nation schema: a stand-in customer file."""

from pyspark.sql import DataFrame, SparkSession

from rfmlens.operators import anomaly, derive, reports
from rfmlens.sources.files import write_table
from rfmlens.sources.tables import fresh_output_dir, read_table


def derive_rfm_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored stand-in customers built from orders, customers and nations.

    The per-customer measures are written once to the shared folder; the cut points and
    the scored rows then read that small table instead of re-aggregating the orders.
    """
    measures = derive.orders_measures(
        read_table(spark, data_dir, "orders"),
        read_table(spark, data_dir, "customer"),
        read_table(spark, data_dir, "nation"),
    )
    stored = write_table(measures, fresh_output_dir(spark, "orders_measures"))
    return derive.scored_columns(derive.score_rfm(stored))


def anomaly_summary_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in customers counted per anomaly flag, with shares."""
    customers = derive_rfm_from_orders(spark, data_dir)
    return reports.anomaly_summary(anomaly.with_anomaly_flag(customers))
