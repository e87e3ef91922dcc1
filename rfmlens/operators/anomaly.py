"""Anomaly detection: population thresholds, rule-based flags and the flag reports.

Thresholds are one-row aggregates over the whole customer table. They enter the flag rule
as one scalar subquery, which Spark runs once and reuses for every reference, so flags are
computed in one distributed pass and never change when the table is filtered afterwards.
When a query does not use the flag, the subquery is pruned with it and costs nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens import constants as K
from rfmlens.functions import labels
from rfmlens.functions.rounding import percent_half_up
from rfmlens.operators.topk import with_position

THRESHOLD_COLUMNS = (
    "mean_frequency",
    "sd_frequency",
    "mean_monetary",
    "sd_monetary",
    "freq_threshold",
    "low_spend_threshold",
)


def anomaly_thresholds(
    df: DataFrame, freq_sigmas: float = K.FREQ_SIGMAS, spend_sigmas: float = K.SPEND_SIGMAS
) -> DataFrame:
    """One row: means, sample deviations and the two unrounded thresholds.

    ``freq_threshold`` is mean + ``freq_sigmas`` deviations of frequency and
    ``low_spend_threshold`` is mean - ``spend_sigmas`` deviations of monetary. A deviation
    is NULL with fewer than two values, and so is the threshold built on it.
    """
    stats = df.agg(
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.stddev_samp(F.col("frequency").cast("double")).alias("sd_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
        F.stddev_samp(F.col("monetary").cast("double")).alias("sd_monetary"),
    )
    return stats.select(
        *THRESHOLD_COLUMNS[:4],
        (F.col("mean_frequency") + freq_sigmas * F.col("sd_frequency")).alias("freq_threshold"),
        (F.col("mean_monetary") - spend_sigmas * F.col("sd_monetary")).alias(
            "low_spend_threshold"
        ),
    )


def single_row(one_row: DataFrame, *names: str) -> Column:
    """The columns of a one-row frame (a global aggregate) as one scalar-subquery struct."""
    return one_row.select(F.struct(*names).alias("_row")).scalar()


def with_anomaly_flag(df: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Adds ``anomaly_flag``: the first true of the four ordered rules, else ``NORMAL``.

    ``thresholds`` (one row with ``freq_threshold`` and ``low_spend_threshold``) defaults
    to :func:`anomaly_thresholds` over ``df`` itself.
    """
    if thresholds is None:
        thresholds = anomaly_thresholds(df)
    limits = single_row(thresholds, "freq_threshold", "low_spend_threshold")
    flag = labels.anomaly_flag(
        F.col("recency"),
        F.col("frequency"),
        F.col("monetary"),
        limits.getField("freq_threshold"),
        limits.getField("low_spend_threshold"),
    )
    return df.withColumn("anomaly_flag", flag)


def flagged_customers(df: DataFrame) -> DataFrame:
    """Rows whose anomaly flag is not ``NORMAL``."""
    return df.filter(labels.is_flagged(F.col("anomaly_flag")))


def anomaly_rate(df: DataFrame) -> DataFrame:
    """One row: flagged rows, all rows and the flagged share in percent (1 place)."""
    counts = df.agg(
        F.count_if(labels.is_flagged(F.col("anomaly_flag"))).alias("flagged"),
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(
        "flagged", "total", percent_half_up(F.col("flagged"), F.col("total"), 1).alias("rate_pct")
    )


def anomaly_report(df: DataFrame, k: int = 15) -> DataFrame:
    """The first ``k`` flagged rows by flag text, then ID and measures, with severity.

    ``flagged_total`` counts all flagged rows. The ordering and limit plan as a top-k
    (each partition keeps ``k`` rows), so no full sort of the flagged rows happens.
    """
    flagged = flagged_customers(df)
    order = [
        F.col("anomaly_flag").asc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("recency").asc_nulls_last(),
        F.col("frequency").asc_nulls_last(),
        F.col("monetary").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("segment").asc_nulls_last(),
    ]
    columns = ["customer_id", "frequency", "recency", "monetary", "country", "segment"]
    top = flagged.select(*columns, "anomaly_flag").orderBy(*order).limit(k)
    total = single_row(flagged.agg(F.count(F.lit(1)).alias("n")), "n").getField("n")
    return with_position(top, order).select(
        "position",
        *columns,
        "anomaly_flag",
        labels.anomaly_severity(F.col("anomaly_flag")).alias("severity"),
        total.alias("flagged_total"),
    )
