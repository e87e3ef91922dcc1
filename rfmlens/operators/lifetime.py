"""What each customer will buy in the coming year, from how often it has bought so far.

A customer buys again at a steady rate of its own. Rates spread around a few typical ones, as gamma
distributions do, and how common each of these is among all customers is fitted to the numbers of customers per pattern (repeat purchases, weeks since the first one), so a
step of the fit costs the same for any number of customers with these patterns. A customer's
forecast weighs the rates by how well they explain its own purchases; one with a short history
thus leans on what is usual.
"""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.operators.derive import distinct_lines, is_purchase, line_amount

YEAR = 365
#: Typical purchases a year, each 1.8 times the one before. Customers beyond the last one are drawn to it
#: no more than ``SHAPE`` purchases would.
RATES = [0.1 * 1.8**i for i in range(16)]
#: The shape of the gamma distribution around each typical rate.
SHAPE = 4.0
FIT_STEPS = 20
#: A customer's mean spend per invoice counts as if it had so many more invoices of the usual value.
USUAL_INVOICES = 2.0


def with_pattern(measures: DataFrame) -> DataFrame:
    """``measures`` of one date with repeats, the purchases after the first, and the weeks they took."""
    weeks = F.ceil((F.datediff("as_of", "first_purchase") + 1) / 7)
    return measures.withColumns({"repeats": F.col("frequency") - 1, "weeks": weeks})


def purchase_patterns(customers: DataFrame) -> DataFrame:
    """(repeats, weeks, n, fit): the customers with each pattern, and how well each rate explains it.

    ``fit`` is 1 for the best of ``RATES``.
    """
    counted = customers.groupBy("repeats", "weeks").agg(F.count(F.lit(1)).alias("n"))
    years = F.col("weeks") * 7 / YEAR
    logs = F.array(
        *(SHAPE * math.log(SHAPE / rate) - (F.col("repeats") + SHAPE) * F.log(years + SHAPE / rate) for rate in RATES)
    )
    scored = counted.select("*", logs.alias("_logs")).select("*", F.array_max("_logs").alias("_best"))
    return scored.select("repeats", "weeks", "n", F.transform("_logs", lambda x: F.exp(x - F.col("_best"))).alias("fit"))


def _weights(shares: Sequence[float]) -> list[Column]:
    return [F.col("fit")[i] * share for i, share in enumerate(shares)]


def fit_rates(patterns: DataFrame) -> list[float]:
    """The share of customers buying at each of ``RATES``, by expectation-maximisation.

    ``patterns`` comes from :func:`purchase_patterns`; it is read at every step, so store it first.
    """
    shares = [1 / len(RATES)] * len(RATES)
    for _ in range(FIT_STEPS):
        weights = _weights(shares)
        known = patterns.select("fit", (F.col("n") / sum(weights[1:], weights[0])).alias("per_weight"))
        sums = known.agg(*(F.sum(w * F.col("per_weight")) for w in weights)).first()
        if sums[0] is None:
            break
        shares = [s / sum(sums) for s in sums]
    return shares


def forecast(customers: DataFrame, patterns: DataFrame, shares: Sequence[float]) -> DataFrame:
    """(as_of, customer_id, frequency, monetary, expected_invoices, expected_revenue) for the next 365 days.

    ``customers`` has the patterns of one date. Revenue per invoice is the customer's own mean,
    drawn towards that of all; a customer that got back more than it paid is expected to bring nothing.
    """
    weights = _weights(shares)
    years = F.col("weeks") * 7 / YEAR
    rates = [w * (F.col("repeats") + SHAPE) / (years + SHAPE / rate) for w, rate in zip(weights, RATES)]
    rate = sum(rates[1:], rates[0]) / sum(weights[1:], weights[0])
    expected = customers.join(patterns.select("repeats", "weeks", rate.alias("expected_invoices")), ["repeats", "weeks"])
    totals = customers.agg(F.sum("monetary").alias("spend"), F.sum("frequency").alias("invoices")).first()
    usual = totals["spend"] / totals["invoices"] if totals["invoices"] else 0.0
    value = (F.col("monetary") + USUAL_INVOICES * usual) / (F.col("frequency") + USUAL_INVOICES)
    revenue = F.greatest(F.col("expected_invoices") * value, F.lit(0.0)).alias("expected_revenue")
    return expected.select("as_of", "customer_id", "frequency", "monetary", "expected_invoices", revenue)


def purchases_from(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """(customer_id, actual_invoices, actual_revenue) in the 365 days from ``as_of``."""
    at = F.col("invoice_ts")
    year = (at >= F.lit(as_of)) & (at < F.lit(as_of + dt.timedelta(days=YEAR)))
    amount = F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount")
    invoices = distinct_lines(lines.filter(F.col("customer_id").isNotNull() & year)).groupBy("customer_id", "invoice_no").agg(amount)
    return invoices.groupBy("customer_id").agg(
        F.count_if(is_purchase(F.col("invoice_no"))).alias("actual_invoices"),
        F.coalesce(F.round(F.sum("amount"), 2).cast("double"), F.lit(0.0)).alias("actual_revenue"),
    )


def forecast_quality(scores: DataFrame) -> DataFrame:
    """Per date with known purchases: deviance and top-tenth revenue, beside those of simple rules.

    The rules expect as many invoices as a customer had so far, and as much revenue. A deviance is
    lower for better forecasts; the top tenth are the customers with the highest (expected) revenue.
    """
    known = scores.filter("actual_invoices IS NOT NULL")
    a = F.col("actual_invoices").cast("double")

    def deviance(expected: str) -> Column:
        e = F.col(expected)
        return F.sum(F.when(a > 0, a * F.log(a / e)).otherwise(0.0) - a + e)

    rows = known.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("customers"),
        deviance("expected_invoices").alias("deviance"),
        deviance("frequency").alias("deviance_by_frequency"),
        *(F.percentile_approx(c, 0.9, 10_000).alias(f"_{c}") for c in ("expected_revenue", "monetary")),
    )

    def top(column: str) -> Column:
        return F.sum(F.when(F.col(column) >= F.col(f"_{column}"), F.col("actual_revenue")))

    tops = known.join(F.broadcast(rows.select("as_of", "_expected_revenue", "_monetary")), "as_of").groupBy("as_of")
    revenue = tops.agg(top("expected_revenue").alias("top_revenue"), top("monetary").alias("top_revenue_by_spend"))
    return rows.drop("_expected_revenue", "_monetary").join(revenue, "as_of")
