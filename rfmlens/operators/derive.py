"""Deriving customer RFM measures, quintile ranks and segments from raw transactions.

The customer file normally arrives precomputed. These operators rebuild it from the
invoice log (or from a generic orders table), so every report can run on fresh data.

Invoice lines are skewed: one wholesale account can hold a large share of all lines.
Lines are therefore first reduced to one row per (customer, invoice) on a shuffle keyed by
both columns, and only then combined per customer with map-side partial aggregation, so no
task ever receives all lines of one customer.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.functions import labels
from rfmlens.operators.anomaly import single_row
from rfmlens.operators.quantiles import exact_quantiles
from rfmlens.operators.reports import cross_share

# Date the derived recency is measured to.
DEFAULT_AS_OF = dt.date(2027, 1, 1)
QUINTILE_CUTS = (0.2, 0.4, 0.6, 0.8)
LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "invoice_ts",
    "customer_id",
    "country",
    "loaded_at",
)


def is_purchase(invoice_no: Column) -> Column:
    """True for a purchase invoice; a leading ``C`` marks a cancellation."""
    return ~F.coalesce(invoice_no.startswith("C"), F.lit(False))


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Exact line value: quantity times the price taken as its 2-place decimal."""
    return quantity.cast("decimal(10,0)") * unit_price.cast("decimal(18,2)")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines with exact copies counted once.

    The shuffle is keyed by (customer_id, invoice_no), which also serves the per-invoice
    aggregation and window that follow, so deduplication costs no extra exchange and hot
    customers are spread over their many invoices. The free-text description, which can
    run to thousands of characters, takes part in the comparison through its SHA-256
    digest, which keeps shuffled rows narrow.
    """
    narrowed = lines.withColumn("description", F.sha2(F.col("description"), 256))
    return narrowed.repartition("customer_id", "invoice_no").dropDuplicates(list(LINE_COLUMNS))


def invoice_partials(lines: DataFrame) -> DataFrame:
    """Per (customer, invoice, country) of known customers: latest time and line value.

    An invoice normally has one country; when its lines name several, it appears once per
    country, which is how the main-country vote counts it. The text column is part of the
    key rather than an aggregation buffer, so Spark keeps a hash aggregation.
    """
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice_no", "country")
        .agg(
            F.max("invoice_ts").alias("invoice_ts"),
            F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount"),
        )
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Invoice partials of known customers, exact copies of a line counted once."""
    known = lines.filter(F.col("customer_id").isNotNull())
    return invoice_partials(distinct_lines(known))


def customers_from_invoices(partials: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer measures from invoice partials (one row per customer, invoice and country).

    frequency counts distinct purchase invoices; recency is the days from the date of the
    latest purchase to ``as_of`` (NULL without a purchase); monetary sums every line,
    cancellations and adjustments included; country is the one on most of the customer's
    distinct invoices (each partial row is one invoice's vote), ties to the smaller text.

    A window over each invoice's partial rows marks one row per invoice for the frequency;
    when the partials are already clustered by (customer_id, invoice_no) it needs no
    exchange. One aggregate per customer, combined map-side, yields every measure.
    """
    per_invoice = Window.partitionBy("customer_id", "invoice_no").orderBy("country")
    first_of_invoice = F.row_number().over(per_invoice) == 1
    purchase = is_purchase(F.col("invoice_no"))
    customers = partials.withColumn("_first", first_of_invoice).groupBy("customer_id").agg(
        F.count_if(F.col("_first") & purchase).alias("frequency"),
        F.max(F.when(purchase, F.col("invoice_ts"))).alias("last_purchase"),
        F.sum("amount").alias("amount"),
        F.mode("country", True).alias("country"),
    )
    recency = F.datediff(F.lit(as_of), F.to_date("last_purchase"))
    return customers.select(
        "customer_id",
        recency.cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.coalesce(F.round(F.col("amount"), 2).cast("double"), F.lit(0.0)).alias("monetary"),
        "country",
    )


def derive_rfm_snapshot(lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer recency, frequency, monetary and main country from invoice lines.

    Exact copies of a line count once, guest lines (no customer) are left out, and late
    lines count like any other.
    """
    return customers_from_invoices(invoice_totals(lines), as_of)


def quintile_cuts(df: DataFrame) -> DataFrame:
    """One row with the 20/40/60/80% cut points of recency, frequency and monetary.

    A cut point at ``p`` is the smallest value with at least ``p`` of the rows at or below
    it, computed exactly in bounded memory by
    :func:`~rfmlens.operators.quantiles.exact_quantiles`.
    """
    measures = ("recency", "frequency", "monetary")
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in measures
                ]
            )
        )
    )
    cuts = exact_quantiles(long, "measure", "value", QUINTILE_CUTS, "discrete")
    wide = cuts.agg(
        *[
            F.max(F.when(F.col("measure") == m, F.col("quantiles")[i - 1])).alias(f"_{m}_cut{i}")
            for m in measures
            for i in range(1, len(QUINTILE_CUTS) + 1)
        ]
    )
    return wide


def score_rfm(df: DataFrame) -> DataFrame:
    """Adds quintile ranks, the RFM group code and the segment label.

    ``rank_f`` and ``rank_m`` are 1 + the cut points the value is strictly above;
    ``rank_r`` is 1 + the recency cut points the value is at or below.
    """
    cuts_row = quintile_cuts(df)
    cuts = single_row(cuts_row, *cuts_row.columns)
    names = {
        m: [cuts.getField(f"_{m}_cut{i}") for i in range(1, 5)]
        for m in ("recency", "frequency", "monetary")
    }
    r = labels.rank_at_or_below(F.col("recency"), names["recency"])
    f = labels.rank_above(F.col("frequency"), names["frequency"])
    m = labels.rank_above(F.col("monetary"), names["monetary"])
    return df.withColumns({"rank_r": r, "rank_f": f, "rank_m": m}).withColumns(
        {
            "group_rfm": labels.group_code(F.col("rank_r"), F.col("rank_f"), F.col("rank_m")),
            "segment": labels.rfm_segment(F.col("rank_r"), F.col("rank_f"), F.col("rank_m")),
        }
    )


def rfm_scores(measures: DataFrame) -> DataFrame:
    """Scores derived customers that bought at least once (frequency >= 1)."""
    return scored_columns(score_rfm(measures.filter(F.col("frequency") >= 1)))


def orders_measures(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Stand-in customer measures from a generic orders / customer / nation schema.

    recency is the days from a customer's last order to the last order date overall;
    frequency counts orders; monetary is ``floor(cents / 200) / 100`` of the cents of the
    customer's ``1-URGENT`` orders, which brings spend into the range the report's tiers
    and anomaly rules expect; country is the nation reached through the customer.
    Orders without a customer set the last order date like any other but make no customer.
    """
    cents = F.round(F.col("o_totalprice").cast("decimal(18,2)") * 100).cast("long")
    known = orders.filter(F.col("o_custkey").isNotNull())
    per_customer = known.groupBy(F.col("o_custkey").alias("customer_id")).agg(
        F.max(F.to_date("o_orderdate")).alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.when(F.col("o_orderpriority") == "1-URGENT", cents)).alias("cents"),
    )
    last_day = single_row(orders.agg(F.max(F.to_date("o_orderdate")).alias("day")), "day")
    countries = customer.select(
        F.col("c_custkey").alias("customer_id"), F.col("c_nationkey").alias("_nation")
    ).join(
        nation.select(F.col("n_nationkey").alias("_nation"), F.col("n_name").alias("country")),
        "_nation",
        "left",
    )
    base = per_customer.join(countries.select("customer_id", "country"), "customer_id", "left")
    cents_total = F.coalesce(F.col("cents"), F.lit(0))
    return base.select(
        "customer_id",
        F.datediff(last_day.getField("day"), F.col("last_order")).cast("int").alias("recency"),
        F.col("frequency").cast("int").alias("frequency"),
        ((cents_total - F.pmod(cents_total, F.lit(200))) / 200 / 100).alias("monetary"),
        "country",
    )


def scored_columns(scored: DataFrame) -> DataFrame:
    """The customer-file columns of a scored table, in file order."""
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "rank_r",
        "rank_f",
        "rank_m",
        "group_rfm",
        "country",
        "segment",
    )


def derive_rfm_from_orders(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """A scored stand-in customer file from a generic orders / customer / nation schema."""
    return scored_columns(score_rfm(orders_measures(orders, customer, nation)))


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Per calendar month of purchase lines: buying customers, purchase invoices, revenue.

    Exact copies count once; guest lines add revenue and invoices but no customer. The two
    distinct counts come from one grouping-sets aggregate keyed by (month, customer) and
    (month, invoice), so a busy month never gathers its customers in a single task.
    """
    purchases = distinct_lines(lines).filter(is_purchase(F.col("invoice_no")))
    month = F.trunc(F.to_date("invoice_ts"), "month").alias("month")
    amount = line_amount(F.col("quantity"), F.col("unit_price"))
    keyed = purchases.select(month, "customer_id", "invoice_no", amount.alias("amount"))
    sets = keyed.groupingSets(
        [["month", "customer_id"], ["month", "invoice_no"]], "month", "customer_id", "invoice_no"
    ).agg(F.grouping_id().alias("gid"), F.sum("amount").alias("amount"))
    # grouping_id 1: per (month, customer); 2: per (month, invoice).
    per_customer, per_invoice = F.col("gid") == 1, F.col("gid") == 2
    return (
        sets.groupBy("month")
        .agg(
            F.count_if(per_customer & F.col("customer_id").isNotNull()).alias("active_customers"),
            F.count_if(per_invoice).alias("purchase_invoices"),
            F.sum(F.when(per_invoice, F.col("amount"))).alias("revenue"),
        )
        .select(
            "month",
            "active_customers",
            "purchase_invoices",
            F.round("revenue", 2).cast("double").alias("revenue"),
        )
        .orderBy("month")
    )


def segment_agreement(exported: DataFrame, derived: DataFrame) -> DataFrame:
    """Exported segment against the segment recomputed from transactions, per customer row.

    ``exported`` holds customer-file rows (repeated rows count each time) and ``derived``
    one scored row per customer; customers present in both are compared. share_of_exported
    is the pair's percentage of its exported segment's matched rows (2 places).
    """
    pairs = exported.select("customer_id", F.col("segment").alias("exported_segment")).join(
        derived.select("customer_id", F.col("segment").alias("derived_segment")), "customer_id"
    )
    return cross_share(pairs, "exported_segment", "derived_segment", "share_of_exported").orderBy(
        F.col("exported_segment").asc_nulls_last(), "derived_segment"
    )
