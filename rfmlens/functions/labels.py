"""Column expressions that label customers: bands, tiers, stages, anomaly flags, scores.

All rules are native ``CASE WHEN`` chains, so they stay inside whole-stage code generation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rfmlens import constants as K


def activity_window(recency: Column, edges: Sequence[float] = K.BATCH_ACTIVITY_EDGES) -> Column:
    """Batch recency band: first upper edge the value is at or below, else the last band.

    NULL recency, like anything above the last edge, is ``Dormant (270d+)``.
    """
    labels = K.ACTIVITY_WINDOWS
    expr = F.when(recency <= edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(recency <= edge, label)
    return expr.otherwise(labels[-1])


def _closed_right_bands(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the interval ``(edges[i], edges[i+1]]`` holding the value, else NULL."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (value > lo) & (value <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def activity_window_bounded(
    recency: Column, edges: Sequence[float] = K.DASHBOARD_ACTIVITY_EDGES
) -> Column:
    """Dashboard recency band over left-open, right-closed intervals; NULL outside them."""
    return _closed_right_bands(recency, edges, K.ACTIVITY_WINDOWS)


def value_tier(monetary: Column, edges: Sequence[float] = K.BATCH_TIER_EDGES) -> Column:
    """Batch spend tier with inclusive lower edges; NULL and negative spend are Low Value."""
    labels = K.VALUE_TIERS
    expr = F.when(monetary >= edges[-1], labels[-1])
    for edge, label in zip(reversed(edges[:-1]), reversed(labels[1:-1])):
        expr = expr.when(monetary >= edge, label)
    return expr.otherwise(labels[0])


def value_tier_bounded(monetary: Column, edges: Sequence[float] = K.DASHBOARD_TIER_EDGES) -> Column:
    """Dashboard spend tier over left-open, right-closed intervals; NULL outside them."""
    return _closed_right_bands(monetary, edges, K.VALUE_TIERS)


def loyalty_pattern(
    segment: Column,
    mapping: Mapping[str, Sequence[str]] = K.LOYALTY_MAPPING,
    fallback: str = K.LOYALTY_FALLBACK,
) -> Column:
    """Loyalty stage of a segment label, matched exactly; unmatched labels and NULL fall back."""
    expr = None
    for stage, segments in mapping.items():
        cond = segment.isin(list(segments))
        expr = F.when(cond, stage) if expr is None else expr.when(cond, stage)
    return expr.otherwise(fallback)


def anomaly_flag(
    recency: Column,
    frequency: Column,
    monetary: Column,
    freq_threshold: Column,
    low_spend_threshold: Column,
) -> Column:
    """First true rule among the four anomaly rules, else ``NORMAL``.

    A comparison with a NULL measure or threshold is not true, so it never fires a rule.
    """
    churned = (recency > K.CHURN_RECENCY) & (frequency <= K.CHURN_MAX_FREQUENCY)
    suspicious = (frequency > freq_threshold) & (monetary < low_spend_threshold)
    going_inactive = (recency > K.INACTIVE_RECENCY) & (monetary > K.INACTIVE_MIN_SPEND)
    zero_spend = monetary == 0
    return (
        F.when(F.coalesce(churned, F.lit(False)), K.FLAG_CHURNED)
        .when(F.coalesce(suspicious, F.lit(False)), K.FLAG_SUSPICIOUS)
        .when(F.coalesce(going_inactive, F.lit(False)), K.FLAG_GOING_INACTIVE)
        .when(F.coalesce(zero_spend, F.lit(False)), K.FLAG_ZERO_SPEND)
        .otherwise(K.FLAG_NORMAL)
    )


def anomaly_severity(flag: Column) -> Column:
    """Card severity of a flag: ``high`` for HIGH RISK, ``medium`` for SUSPICIOUS or ALERT."""
    return (
        F.when(flag.contains("HIGH RISK"), "high")
        .when(flag.contains("SUSPICIOUS") | flag.contains("ALERT"), "medium")
        .otherwise("ok")
    )


def is_flagged(flag: Column) -> Column:
    """True when the flag is an anomaly rather than ``NORMAL``."""
    return flag != K.FLAG_NORMAL


def rank_above(value: Column, cuts: Sequence[Column]) -> Column:
    """1 + the number of cut points the value is strictly above (higher is better)."""
    total = F.lit(1)
    for cut in cuts:
        total = total + F.when(value > cut, 1).otherwise(0)
    return total.cast("int")


def rank_at_or_below(value: Column, cuts: Sequence[Column]) -> Column:
    """1 + the number of cut points the value is at or below (low recency ranks high)."""
    total = F.lit(1)
    for cut in cuts:
        total = total + F.when(value <= cut, 1).otherwise(0)
    return total.cast("int")


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    """Segment label of three quintile ranks, first matching rule."""
    return (
        F.when((r == 5) & (f == 5) & (m == 5), "Champion")
        .when((r >= 3) & (f >= 4), "Loyal Customers")
        .when((r >= 4) & (m == 5), "Recent High Spender")
        .when((r >= 4) & (f >= 2), "Potential Loyalist")
        .when(r == 5, "New Customers")
        .when(r == 4, "Promising")
        .when((r == 3) & (f >= 2), "Need Attention")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when(r >= 2, "About To Sleep")
        .otherwise("Lost Lowest")
    )


def group_code(r: Column, f: Column, m: Column) -> Column:
    """The three ranks written together, such as ``534``."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))
