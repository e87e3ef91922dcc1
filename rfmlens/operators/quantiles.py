"""Exact quantiles in bounded memory, by bracketing and then ranking a small remainder.

Spark's exact ``percentile`` keeps a count for every distinct value of a group in one task.
Here a Greenwald-Khanna sketch (``percentile_approx``) first brackets each wanted rank
between two values whose ranks are guaranteed to lie below and above it (the sketch's rank
error is at most ``n / accuracy``; the brackets leave five times that). A second pass
counts the values below each bracket and reduces the values inside it to (value, count)
pairs, combined map-side, and a running sum over those few distinct values picks the exact
order statistic. Memory per task is bounded by the sketch and the number of distinct values
inside a bracket, not by the input's distinct values or by ties.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.operators.anomaly import single_row

DEFAULT_ACCURACY = 100_000


def _dec(p: float) -> Column:
    return F.lit(Decimal(str(p))).cast("decimal(20,18)")


def _wanted_ranks(n: Column, p: float, method: str) -> tuple[Column, Column, Column]:
    """0-based lower and upper ranks and the interpolation weight for probability ``p``."""
    if method == "linear":
        h = (n - 1).cast("decimal(20,0)") * _dec(p)
        lower = F.floor(h).cast("long")
        upper = F.least(lower + 1, n - 1)
        weight = (h - lower).cast("double")
        return lower, upper, weight
    if method == "discrete":
        rank = (F.ceil(n.cast("decimal(20,0)") * _dec(p)).cast("long") - 1)
        rank = F.greatest(rank, F.lit(0).cast("long"))
        return rank, rank, F.lit(0.0)
    raise ValueError(f"unknown method {method!r}")


def exact_quantiles(
    long: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float],
    method: str = "linear",
    accuracy: int = DEFAULT_ACCURACY,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``key``: ``n`` (non-NULL values) and ``quantiles``, aligned with ``probs``.

    ``linear`` interpolates between neighbouring order statistics at ``h = (n - 1) p``;
    ``discrete`` returns the smallest value with at least ``p`` of the values at or below it.
    There must be few keys: their brackets reach the rows as one scalar subquery, so the rows
    themselves are never shuffled by key. ``extra`` aggregates over the value column (named ``_v``) ride along in the first pass
    and are returned as further columns.
    """
    margin = 5.0 / accuracy
    edges = []
    for p in probs:
        edges += [max(0.0, p - margin), min(1.0, p + margin)]
    rows = long.select(F.col(key), F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull()
    )
    sketch = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", edges, accuracy).alias("_edges"),
        *extra,
    )
    extra_names = [c for c in sketch.columns if c not in (key, "_n", "_edges")]
    brackets = F.map_from_entries(F.collect_list(F.struct(key, "_edges")))
    edges_of_key = single_row(sketch.filter(F.col(key).isNotNull()).agg(brackets.alias("by_key")), "by_key")
    with_edges = rows.withColumn("_edges", edges_of_key.getField("by_key")[F.col(key)])
    lo = [F.col("_edges")[2 * i] for i in range(len(probs))]
    hi = [F.col("_edges")[2 * i + 1] for i in range(len(probs))]

    # One pass tags every value, per wanted rank, as below, inside or above its bracket and
    # aggregates map-side: below and above collapse to a count and the nearest value;
    # inside values collapse to (value, count), so ties never pile up as separate rows.
    zone_tags = F.array(
        *[
            F.struct(
                F.lit(i).alias("_t"),
                F.when(F.col("_v") < lo[i], F.lit(-1))
                .when(F.col("_v") > hi[i], F.lit(1))
                .otherwise(F.lit(0))
                .alias("_zone"),
            )
            for i in range(len(probs))
        ]
    )
    tagged = with_edges.select(key, "_v", F.inline(zone_tags))
    inside_value = F.when(F.col("_zone") == 0, F.col("_v"))
    zones = tagged.groupBy(key, "_t", "_zone", inside_value.alias("_iv")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.max("_v").alias("_max"),
        F.min("_v").alias("_min"),
    )
    # The sketch ranks by ceil(q * n) while linear positions use (n - 1) * p, so on small
    # inputs a wanted rank can sit one place outside its bracket; the nearest values below
    # and above the bracket cover that case.
    edges_of = zones.groupBy(key, "_t").agg(
        F.sum(F.when(F.col("_zone") == -1, F.col("_c")).otherwise(0)).alias("_below"),
        F.max(F.when(F.col("_zone") == -1, F.col("_max"))).alias("_prev"),
        F.min(F.when(F.col("_zone") == 1, F.col("_min"))).alias("_next"),
    )
    by_value = Window.partitionBy(key, "_t").orderBy("_iv").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = zones.filter(F.col("_zone") == 0).select(
        key, "_t", F.col("_iv").alias("_v"), F.sum("_c").over(by_value).alias("_end"), "_c"
    )

    targets = sketch.select(key, "_n").select(
        key,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_t"),
                        _wanted_ranks(F.col("_n"), p, method)[0].alias("_r_lo"),
                        _wanted_ranks(F.col("_n"), p, method)[1].alias("_r_hi"),
                        _wanted_ranks(F.col("_n"), p, method)[2].alias("_w"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    ).join(edges_of, [key, "_t"])
    lo_at = F.col("_r_lo") - F.col("_below")
    hi_at = F.col("_r_hi") - F.col("_below")

    def covers(at: Column) -> Column:
        return (at >= F.col("_end") - F.col("_c")) & (at < F.col("_end"))

    found = (
        targets.join(inside, [key, "_t"], "left")
        .groupBy(key, "_t", "_w", "_prev", "_next", lo_at.alias("_lo_at"), hi_at.alias("_hi_at"))
        .agg(
            F.max(F.when(covers(lo_at), F.col("_v"))).alias("_in_lo"),
            F.max(F.when(covers(hi_at), F.col("_v"))).alias("_in_hi"),
        )
    )

    def resolve(inside_col: str, offset_col: str) -> Column:
        outside = F.when(F.col(offset_col) < 0, F.col("_prev")).otherwise(F.col("_next"))
        return F.coalesce(F.col(inside_col), outside)

    picked = found.select(
        key,
        "_t",
        resolve("_in_lo", "_lo_at").alias("_x_lo"),
        resolve("_in_hi", "_hi_at").alias("_x_hi"),
        "_w",
    ).select(
        key,
        "_t",
        (F.col("_x_lo") + F.col("_w") * (F.col("_x_hi") - F.col("_x_lo"))).alias("_q"),
    )
    gathered = picked.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_t", "_q"))).alias("_qs")
    )
    return sketch.join(gathered, key, "left").select(
        key,
        F.col("_n").alias("n"),
        F.transform(F.col("_qs"), lambda s: s["_q"]).alias("quantiles"),
        *extra_names,
    )
