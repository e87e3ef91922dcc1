"""Buying habits from the invoice log: retention per cohort, busy hours, and stale segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.parse import parse_int
from rfmlens.functions.rounding import percent_half_up
from rfmlens.operators.anomaly import single_row
from rfmlens.operators.derive import is_purchase

RANKS = ("rank_r", "rank_f", "rank_m")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: the cohort's size and its buying customers.

    Months in which nobody of a cohort bought are listed too, up to the last month with a
    purchase by any customer. A customer is reduced to its few distinct months first.
    """
    bought = lines.filter(F.col("customer_id").isNotNull() & is_purchase(F.col("invoice_no")))
    month = F.trunc(F.to_date("invoice_ts"), "month")
    months = bought.groupBy("customer_id").agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("_months"))
    active = (
        months.select("cohort_month", F.explode("_months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    last = single_row(active.agg(F.max("month").alias("month")), "month").getField("month")
    sizes = active.filter("month = cohort_month").select(
        "cohort_month", F.col("active").alias("cohort_size"), last.alias("_last")
    )
    every_month = F.explode(F.sequence("cohort_month", "_last", F.expr("INTERVAL 1 MONTH")))
    grid = sizes.select("cohort_month", "cohort_size", every_month.alias("month"))
    still = F.coalesce("active", F.lit(0)).cast("long")
    return (
        grid.join(active, ["cohort_month", "month"], "left")
        .select(
            "cohort_month",
            "month",
            F.round(F.months_between("month", "cohort_month")).cast("int").alias("months_since"),
            "cohort_size",
            still.alias("active"),
            percent_half_up(still, F.col("cohort_size"), 2).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month")
    )


def peak_activity_hours(lines: DataFrame) -> DataFrame:
    """Distinct purchase invoices and known customers per weekday (1 is Monday) and hour."""
    bought = lines.filter(is_purchase(F.col("invoice_no")))
    weekday = (F.weekday("invoice_ts") + 1).cast("int").alias("weekday")
    return (
        bought.groupBy(weekday, F.hour("invoice_ts").alias("hour"))
        .agg(
            F.count_distinct("invoice_no").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .orderBy("weekday", "hour")
    )


def _latest_export(snapshot: DataFrame) -> DataFrame:
    """Each customer's row with the highest index; ties go to the smaller texts, NULL last."""
    texts = ("segment", *RANKS)
    order = [-F.col("_c0")]
    for c in texts:
        order += [F.col(c).isNull(), F.col(c)]
    row = F.min_by(F.struct(*texts), F.struct(*(o.alias(f"_{i}") for i, o in enumerate(order))))
    return snapshot.groupBy("customer_id").agg(row.alias("exported"))


def segment_drift(snapshot: DataFrame, scored: DataFrame) -> DataFrame:
    """Exported against recomputed segment and ranks, for every customer on either side.

    ``segment_changed`` is NULL for customers on one side only; a missing exported segment
    counts as different. Rank changes are recomputed minus exported rank.
    """
    recomputed = scored.select("customer_id", F.struct("segment", *RANKS).alias("recomputed"))
    both = _latest_export(snapshot).join(recomputed, "customer_id", "full")
    old, new = F.col("exported"), F.col("recomputed")

    def change(rank: str) -> Column:
        return (new[rank].cast("long") - parse_int(old[rank]).cast("long")).alias(f"{rank}_change")

    compared = old.isNotNull() & new.isNotNull()
    return both.select(
        "customer_id",
        old.isNotNull().alias("in_export"),
        new.isNotNull().alias("in_log"),
        old["segment"].alias("exported_segment"),
        new["segment"].alias("recomputed_segment"),
        F.when(compared, ~old["segment"].eqNullSafe(new["segment"])).alias("segment_changed"),
        *map(change, RANKS),
    )
