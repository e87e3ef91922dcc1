"""The batch report's aggregates over labelled customer rows.

Every report is a hash aggregate with partial (map-side) and final phases. Shares of a
total are computed over the already aggregated rows, never over customer rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from rfmlens import constants as K
from rfmlens.functions import labels
from rfmlens.functions.rounding import mean_half_up, percent_half_up
from rfmlens.operators.topk import top_k

ONE_ROW_REPORTS = ("anomaly_thresholds", "anomaly_rate", "final_summary", "kpi_summary", "loyalty_rates")

def _share_of_all(counts: DataFrame, count_col: str, places: int = 2) -> Column:
    """Percentage of each aggregated row's count in the sum over all aggregated rows."""
    total = F.sum(count_col).over(Window.partitionBy())
    return percent_half_up(F.col(count_col), total, places)


def distribution(df: DataFrame, key: str, count_name: str = "customers") -> DataFrame:
    """Rows per distinct ``key`` value, most common first."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last())
    )


def distribution_with_share(
    df: DataFrame, key: str, count_name: str = "customers", share_name: str = "percentage"
) -> DataFrame:
    """Rows per distinct ``key`` value with each value's share of all rows (2 places)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn(share_name, _share_of_all(counts, count_name)).orderBy(
        F.col(count_name).desc(), F.col(key).asc_nulls_last()
    )


def segment_distribution(df: DataFrame) -> DataFrame:
    """Customers per segment (exact text) with their share of all customers."""
    return distribution_with_share(df, "segment", "customer_count")


def activity_distribution(df: DataFrame) -> DataFrame:
    """Customers per recency band that occurs."""
    return distribution(df, "activity_window")


def anomaly_summary(df: DataFrame) -> DataFrame:
    """Customers per anomaly flag, NORMAL included, with their share."""
    return distribution_with_share(df, "anomaly_flag")


def profile(df: DataFrame, key: str, measures: dict[str, tuple[str, int]]) -> DataFrame:
    """Customers per ``key`` with exact means rounded half up.

    ``measures`` maps an output name to (input column, decimal places).
    """
    aggs = [F.count(F.lit(1)).alias("customers")]
    aggs += [mean_half_up(F.col(src), places).alias(name) for name, (src, places) in measures.items()]
    return df.groupBy(key).agg(*aggs)


def _top_groups(grouped: DataFrame, key: str, k: int) -> DataFrame:
    order = [F.col("customers").desc(), F.col(key).asc_nulls_last()]
    return top_k(grouped, order, k).drop("position")


def country_profile(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most customers: count, mean spend and mean frequency."""
    grouped = profile(df, "country", {"avg_spend": ("monetary", 2), "avg_freq": ("frequency", 1)})
    return _top_groups(grouped, "country", k)


def rfm_group_profile(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common RFM score groups with mean spend, frequency and recency."""
    grouped = profile(
        df,
        "group_rfm",
        {
            "avg_spend": ("monetary", 2),
            "avg_freq": ("frequency", 1),
            "avg_recency": ("recency", 1),
        },
    )
    return _top_groups(grouped, "group_rfm", k)


def value_tier_profile(df: DataFrame) -> DataFrame:
    """Customers, mean frequency and mean spend per batch value tier."""
    grouped = profile(df, "value_tier", {"avg_freq": ("frequency", 1), "avg_spend": ("monetary", 2)})
    return grouped.orderBy(F.col("customers").desc(), "value_tier")


def loyalty_profile(df: DataFrame) -> DataFrame:
    """Customers and mean spend per loyalty stage."""
    grouped = profile(df, "loyalty_pattern", {"avg_spend": ("monetary", 2)})
    return grouped.orderBy(F.col("customers").desc(), "loyalty_pattern")


def top_customers_by_frequency(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent buyers: ID, frequency, recency, monetary and segment."""
    order = [
        F.col("frequency").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("recency").asc_nulls_last(),
        F.col("monetary").asc_nulls_last(),
        F.col("segment").asc_nulls_last(),
    ]
    picked = df.select("customer_id", "frequency", "recency", "monetary", "segment")
    return top_k(picked, order, k).select(
        "position", "customer_id", "frequency", "recency", "monetary", "segment"
    )


def top_customers_by_monetary(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest spenders: ID, monetary, frequency, country and segment."""
    order = [
        F.col("monetary").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("frequency").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("segment").asc_nulls_last(),
    ]
    picked = df.select("customer_id", "monetary", "frequency", "country", "segment")
    return top_k(picked, order, k).select(
        "position", "customer_id", "monetary", "frequency", "country", "segment"
    )


def cross_share(df: DataFrame, outer: str, inner: str, share_name: str) -> DataFrame:
    """Rows per (outer, inner) pair with the pair's share of its ``outer`` group (2 places)."""
    counts = df.groupBy(outer, inner).agg(F.count(F.lit(1)).alias("customers"))
    group_total = F.sum("customers").over(Window.partitionBy(outer))
    return counts.withColumn(share_name, percent_half_up(F.col("customers"), group_total, 2))


def activity_by_segment(df: DataFrame) -> DataFrame:
    """Customers per (segment, recency band) and the band's share of the segment."""
    return cross_share(df, "segment", "activity_window", "share_of_segment").orderBy(
        F.col("segment").asc_nulls_last(), "activity_window"
    )


def anomaly_by_country(df: DataFrame) -> DataFrame:
    """Customers per (country, flag) and the country's flagged share (2 places)."""
    counts = df.groupBy("country", "anomaly_flag").agg(F.count(F.lit(1)).alias("customers"))
    by_country = Window.partitionBy("country")
    flagged = F.sum(
        F.when(labels.is_flagged(F.col("anomaly_flag")), F.col("customers")).otherwise(0)
    ).over(by_country)
    share = percent_half_up(flagged, F.sum("customers").over(by_country), 2)
    return counts.withColumn("country_flagged_pct", share).orderBy(
        F.col("country").asc_nulls_last(), "anomaly_flag"
    )


def final_summary(df: DataFrame) -> DataFrame:
    """One row summarising the batch report.

    One shuffle computes three grouping sets at once: per segment, per country and the
    whole table. A second, tiny aggregate over those rows picks the top segment and
    country (most rows, ties to the smaller text, NULL last), so empty input still gives
    exactly one row.
    """
    flagged = labels.is_flagged(F.col("anomaly_flag"))
    sets = df.groupingSets(
        [["segment"], ["country"], []],
        "segment",
        "country",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("segment") == K.LOYAL_SEGMENT).alias("loyal"),
        F.count_if(F.col("segment").isin(list(K.AT_RISK_SEGMENTS))).alias("at_risk"),
        F.count_if(flagged).alias("flagged"),
        mean_half_up(F.col("monetary"), 2).alias("avg_spend"),
    )
    # grouping_id: 1 = per segment (country aggregated), 2 = per country, 3 = whole table.
    by_segment, by_country, whole = F.col("gid") == 1, F.col("gid") == 2, F.col("gid") == 3

    def top(key: str, level: Column) -> Column:
        rank = F.struct((-F.col("n")).alias("n"), F.col(key).isNull().alias("null"), F.col(key))
        return F.min_by(F.when(level, F.col(key)), F.when(level, rank))

    def whole_value(name: str) -> Column:
        return F.coalesce(F.max(F.when(whole, F.col(name))), F.lit(0))

    summary = sets.agg(
        whole_value("n").alias("customers"),
        F.count_if(by_country).alias("countries"),
        top("segment", by_segment).alias("top_segment"),
        top("country", by_country).alias("top_country"),
        whole_value("loyal").alias("loyal"),
        whole_value("at_risk").alias("at_risk"),
        F.max(F.when(whole, F.col("avg_spend"))).alias("avg_spend"),
        whole_value("flagged").alias("anomaly_count"),
    )
    return summary.select(
        "customers",
        "countries",
        "top_segment",
        "top_country",
        "loyal",
        "at_risk",
        "avg_spend",
        "anomaly_count",
        percent_half_up(F.col("anomaly_count"), F.col("customers"), 1).alias("anomaly_rate"),
    )


def report_cells(by_name: dict[str, DataFrame]) -> DataFrame:
    """Reports as one table (report, item, field, number, text), one row per cell outside the key.

    ``item`` is the row's key (its first column) as text, empty for reports of one row.
    Numbers go to ``number``; texts and customer IDs go to ``text``.
    """

    def cell(field: StructField) -> Column:
        is_number = isinstance(field.dataType, NumericType) and field.name != "customer_id"
        value, none = F.col(field.name), F.lit(None)
        return F.struct(
            F.lit(field.name).alias("field"),
            (value if is_number else none).cast("double").alias("number"),
            (none if is_number else value).cast("string").alias("text"),
        )

    cells = []
    for name, report in by_name.items():
        fields = [*report.schema]
        item = F.lit("")
        if name not in ONE_ROW_REPORTS:
            item = F.col(fields.pop(0).name).cast("string")
        values = F.inline(F.array(*map(cell, fields)))
        cells.append(report.select(F.lit(name).alias("report"), item.alias("item"), values))
    return reduce(DataFrame.unionByName, cells)
