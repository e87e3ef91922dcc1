"""Customers as they stood at past dates: measures, scores and segments from the invoice log.

A line counts from the first asked date after it. Each customer's lines are summed up between
dates, and running totals over those few sums give its measures at every date, so the log is read
and shuffled once however many dates are asked for.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.functions import labels
from rfmlens.operators.derive import QUINTILE_CUTS, distinct_lines, is_purchase, line_amount
from rfmlens.operators.quantiles import exact_quantiles

MEASURES = ("recency", "frequency", "monetary")


def measures_at(lines: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per date and customer with a purchase before it: the measures from earlier lines only.

    recency, frequency and monetary follow :func:`~rfmlens.operators.derive.derive_rfm_snapshot`,
    with recency counted to the date. first_purchase and last_purchase are days.
    """
    days = sorted(set(dates))
    at = F.col("invoice_ts")
    earlier = lines.filter(F.col("customer_id").isNotNull() & (at < F.lit(days[-1])))
    passed = sum(((at >= F.lit(day)).cast("int") for day in days), F.lit(0))
    invoices = (
        distinct_lines(earlier)
        .groupBy("customer_id", "invoice_no", passed.alias("_from"))
        .agg(
            F.min("invoice_ts").alias("first"),
            F.max("invoice_ts").alias("last"),
            F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount"),
        )
    )
    once = F.row_number().over(Window.partitionBy("customer_id", "invoice_no").orderBy("_from")) == 1
    bought = is_purchase(F.col("invoice_no"))
    sums = invoices.withColumn("_once", once).groupBy("customer_id", "_from").agg(
        F.count_if(F.col("_once") & bought).alias("frequency"),
        F.min(F.when(bought, F.to_date("first"))).alias("first"),
        F.max(F.when(bought, F.to_date("last"))).alias("last"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"),
    )
    customer = Window.partitionBy("customer_id").orderBy("_from")
    until = F.lead("_from", 1, len(days)).over(customer)
    so_far = customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sums.select(
        "customer_id",
        F.slice(F.array(*map(F.lit, days)), F.col("_from") + 1, until - F.col("_from")).alias("_days"),
        F.sum("frequency").over(so_far).alias("frequency"),
        F.min("first").over(so_far).alias("first_purchase"),
        F.max("last").over(so_far).alias("last_purchase"),
        F.round(F.sum("amount").over(so_far), 2).cast("double").alias("monetary"),
    )
    return totals.filter("frequency >= 1").select(F.explode("_days").alias("as_of"), "*").select(
        "as_of",
        "customer_id",
        F.datediff("as_of", "last_purchase").alias("recency"),
        "frequency",
        "monetary",
        "first_purchase",
        "last_purchase",
    )


def segments_at(measures: DataFrame) -> DataFrame:
    """(as_of, customer_id, segment), with quintile cut points taken anew for each date."""
    name = F.concat_ws(" ", F.col("as_of").cast("string"), F.col("measure"))
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES))
    long = measures.select("as_of", F.inline(values)).select(name.alias("key"), "value")
    cuts = exact_quantiles(long, "key", "value", QUINTILE_CUTS, "discrete")
    parts = F.split("key", " ")
    by_date = cuts.groupBy(parts[0].cast("date").alias("as_of")).agg(
        *(F.max(F.when(parts[1] == m, F.col("quantiles"))).alias(f"_{m}") for m in MEASURES)
    )
    # One row for each asked date.
    scored = measures.join(F.broadcast(by_date), "as_of")
    edges = {m: [F.col(f"_{m}")[i] for i in range(len(QUINTILE_CUTS))] for m in MEASURES}
    ranks = [
        labels.rank_at_or_below(F.col("recency"), edges["recency"]).alias("_r"),
        labels.rank_above(F.col("frequency"), edges["frequency"]).alias("_f"),
        labels.rank_above(F.col("monetary"), edges["monetary"]).alias("_m"),
    ]
    segment = labels.rfm_segment(F.col("_r"), F.col("_f"), F.col("_m"))
    return scored.select("as_of", "customer_id", *ranks).select("as_of", "customer_id", segment.alias("segment"))


def segment_migration(segments: DataFrame) -> DataFrame:
    """Customers per date, segment at the date before (NULL without one) and segment at the date.

    A customer once scored is scored at every later date, so its row before is the date before.
    """
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("as_of"))
    moves = segments.select("as_of", before.alias("from_segment"), F.col("segment").alias("to_segment"))
    return (
        moves.groupBy("as_of", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("as_of", F.col("from_segment").asc_nulls_first(), "to_segment")
    )


def spend_by_segment(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Per quarter and segment held on its first day: buying customers, their invoices, and revenue.

    ``segments`` comes from :func:`segments_at` for the first days of quarters. The segment is
    NULL for customers without a purchase before the quarter.
    """
    known = distinct_lines(lines.filter(F.col("customer_id").isNotNull()))
    quarter = F.trunc(F.to_date("invoice_ts"), "quarter").alias("quarter")
    amount = line_amount(F.col("quantity"), F.col("unit_price"))
    invoices = known.groupBy("customer_id", "invoice_no", quarter).agg(F.sum(amount).alias("amount"))
    held = segments.select("customer_id", F.col("as_of").alias("quarter"), "segment")
    bought = is_purchase(F.col("invoice_no"))
    return (
        invoices.join(held, ["customer_id", "quarter"], "left")
        .groupBy("quarter", "segment")
        .agg(
            F.count_distinct(F.when(bought, F.col("customer_id"))).alias("customers"),
            F.count_distinct(F.when(bought, F.col("invoice_no"))).alias("invoices"),
            F.coalesce(F.round(F.sum("amount"), 2).cast("double"), F.lit(0.0)).alias("revenue"),
        )
        .orderBy("quarter", F.col("segment").asc_nulls_first())
    )
