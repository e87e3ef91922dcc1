"""Operators that append one label column to a customer table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens import constants as K
from rfmlens.functions import labels


def with_activity_window(
    df: DataFrame, edges: Sequence[float] = K.BATCH_ACTIVITY_EDGES
) -> DataFrame:
    """Adds ``activity_window``: the batch recency band, never NULL."""
    return df.withColumn("activity_window", labels.activity_window(F.col("recency"), edges))


def with_activity_window_bounded(
    df: DataFrame, edges: Sequence[float] = K.DASHBOARD_ACTIVITY_EDGES
) -> DataFrame:
    """Adds ``activity_window``: the dashboard band, NULL outside ``(0, 999]``."""
    return df.withColumn(
        "activity_window", labels.activity_window_bounded(F.col("recency"), edges)
    )


def with_value_tier(df: DataFrame, edges: Sequence[float] = K.BATCH_TIER_EDGES) -> DataFrame:
    """Adds ``value_tier``: the batch spend tier, never NULL."""
    return df.withColumn("value_tier", labels.value_tier(F.col("monetary"), edges))


def with_value_tier_bounded(
    df: DataFrame, edges: Sequence[float] = K.DASHBOARD_TIER_EDGES
) -> DataFrame:
    """Adds ``value_tier``: the dashboard tier, NULL outside ``(-1, 999999]``."""
    return df.withColumn("value_tier", labels.value_tier_bounded(F.col("monetary"), edges))


def with_loyalty_pattern(
    df: DataFrame,
    mapping: Mapping[str, Sequence[str]] = K.LOYALTY_MAPPING,
    fallback: str = K.LOYALTY_FALLBACK,
) -> DataFrame:
    """Adds ``loyalty_pattern``: the loyalty stage of the segment."""
    return df.withColumn(
        "loyalty_pattern", labels.loyalty_pattern(F.col("segment"), mapping, fallback)
    )


def with_severity(df: DataFrame) -> DataFrame:
    """Adds ``severity``: high, medium or ok for the row's anomaly flag."""
    return df.withColumn("severity", labels.anomaly_severity(F.col("anomaly_flag")))
