"""The dashboard's tables: facet filters, search, headline figures, charts and samples.

``view`` below is the labelled dashboard table after the facet filter. Flags were fixed
over the whole cleaned table before any filter, so filtering never changes a flag.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmlens import constants as K
from rfmlens.functions import labels
from rfmlens.functions.rounding import (
    MEASURE_DECIMAL,
    mean_half_up,
    percent_half_up,
    round_half_up,
    whole_ratio_half_up,
)
from rfmlens.operators.anomaly import single_row
from rfmlens.operators.quantiles import exact_quantiles
from rfmlens.operators.topk import top_k

DASHBOARD_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "country",
    "segment",
    "activity_window",
    "value_tier",
    "loyalty_pattern",
    "anomaly_flag",
)


def facet_match(
    segments: Iterable[str] | None = None,
    countries: Iterable[str] | None = None,
    tiers: Iterable[str] | None = K.VALUE_TIERS,
) -> Column:
    """True when a row's segment, country and tier are each in their selection.

    ``None`` skips that test (NULLs included); an empty selection keeps nothing; a NULL
    value is in no selection.
    """
    cond = F.lit(True)
    for name, chosen in (("segment", segments), ("country", countries), ("value_tier", tiers)):
        if chosen is None:
            continue
        chosen = list(dict.fromkeys(chosen))
        test = F.col(name).isin(chosen) if chosen else F.lit(False)
        cond = cond & F.coalesce(test, F.lit(False))
    return cond


def filter_customers(
    df: DataFrame,
    segments: Iterable[str] | None = None,
    countries: Iterable[str] | None = None,
    tiers: Iterable[str] | None = K.VALUE_TIERS,
) -> DataFrame:
    """Rows chosen by the three facets, as the dashboard sidebar selects them."""
    return df.filter(facet_match(segments, countries, tiers))


def default_view(df: DataFrame) -> DataFrame:
    """All segments and countries, all four tiers: rows with a value tier.

    The four tiers tile ``(-1, 999999]`` without gaps, so the test is written as that
    range on spend, which keeps the pushed-down predicate small.
    """
    lo, hi = K.DASHBOARD_TIER_EDGES[0], K.DASHBOARD_TIER_EDGES[-1]
    return df.filter((F.col("monetary") > lo) & (F.col("monetary") <= hi))


def id_matches(pattern: str | None) -> Column:
    """True when ``pattern`` (a Java regular expression) occurs in the ID's decimal text."""
    if not pattern:
        return F.lit(True)
    return F.col("customer_id").cast("string").rlike(pattern)


def search_customers(view: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose customer ID text contains a match of ``pattern``; empty keeps all."""
    return view.filter(id_matches(pattern))


def _headline(extra: Sequence[Column] = ()) -> list[Column]:
    flagged = labels.is_flagged(F.col("anomaly_flag"))
    return [
        F.count(F.lit(1)).alias("customers"),
        *extra,
        mean_half_up(F.col("monetary"), 2).alias("avg_spend"),
        F.count_if(F.col("segment") == K.LOYAL_SEGMENT).alias("loyal"),
        F.count_if(F.col("segment").isin(list(K.AT_RISK_SEGMENTS))).alias("at_risk"),
        F.count_if(flagged).alias("_flagged"),
    ]


def _finish_headline(agg: DataFrame, keys: Sequence[str], with_countries: bool) -> DataFrame:
    return agg.select(
        *keys,
        "customers",
        *(["countries"] if with_countries else []),
        "avg_spend",
        "loyal",
        "at_risk",
        whole_ratio_half_up(F.col("_flagged") * 100, F.col("customers")).alias(
            "anomaly_rate_pct"
        ),
    )


def kpi_summary(view: DataFrame) -> DataFrame:
    """The six headline figures of a view in one row; empty views still give one row."""
    agg = view.agg(*_headline([F.count_distinct("country").alias("countries")]))
    return _finish_headline(agg, [], True)


def kpi_by_country(view: DataFrame) -> DataFrame:
    """Headline figures of every single-country selection, in one aggregate."""
    agg = view.filter(F.col("country").isNotNull()).groupBy("country").agg(*_headline())
    return _finish_headline(agg, ["country"], False).orderBy("country")


def loyalty_rates(view: DataFrame) -> DataFrame:
    """Loyal and Growing stages as whole percentages of the view."""
    agg = view.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("loyalty_pattern") == "Loyal").alias("loyal"),
        F.count_if(F.col("loyalty_pattern") == "Growing").alias("growing"),
    )
    return agg.select(
        whole_ratio_half_up(F.col("loyal") * 100, F.col("n")).alias("loyal_rate_pct"),
        whole_ratio_half_up(F.col("growing") * 100, F.col("n")).alias("growing_rate_pct"),
    )


def selection_coverage(
    df: DataFrame,
    segments: Iterable[str] | None = None,
    countries: Iterable[str] | None = None,
    tiers: Iterable[str] | None = K.VALUE_TIERS,
    pattern: str | None = None,
) -> DataFrame:
    """One row: rows a facet selection plus ID search shows, against all cleaned rows.

    Both counts come from a single pass over the labelled table.
    """
    shown = facet_match(segments, countries, tiers) & id_matches(pattern)
    return df.agg(
        F.count_if(shown).alias("shown"),
        F.count(F.lit(1)).alias("total"),
    )


def _measures_long(view: DataFrame) -> DataFrame:
    return view.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                    for m in ("frequency", "recency", "monetary")
                ]
            )
        )
    )


def _all_measures(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("frequency",), ("recency",), ("monetary",)], "measure string"
    )


def describe_measures(view: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each measure.

    Quartiles interpolate linearly between order statistics and are exact, computed by
    :func:`~rfmlens.operators.quantiles.exact_quantiles` in bounded memory. Every figure
    but the count is rounded half up to 2 places; an empty view gives counts of 0.
    """
    value = F.col("_v")
    stats = exact_quantiles(
        _measures_long(view),
        "measure",
        "value",
        [0.25, 0.5, 0.75],
        extra=[
            mean_half_up(value, 2).alias("mean"),
            F.stddev_samp(value).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        ],
    ).select("measure", F.col("n").alias("count"), "mean", "std", "min", "max", F.col("quantiles").alias("q"))
    out = _all_measures(view.sparkSession).join(stats, "measure", "left")
    return out.select(
        "measure",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        round_half_up(F.col("std"), 2).alias("std"),
        round_half_up(F.col("min"), 2).alias("min"),
        *[round_half_up(F.col("q")[i], 2).alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
        round_half_up(F.col("max"), 2).alias("max"),
    )


def describe_measures_approx(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quartiles (rank error at most ``1/accuracy`` of n).

    ``percentile_approx`` keeps a bounded sketch per measure, so memory stays fixed however
    many rows or distinct values the view holds.
    """
    long = _measures_long(view)
    stats = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    out = _all_measures(view.sparkSession).join(stats, "measure", "left")
    return out.select(
        "measure",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def _label_table(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        [(i, v) for i, v in enumerate(values, start=1)], f"position int, {column} string"
    )


def activity_distribution_ordered(view: DataFrame) -> DataFrame:
    """Rows in each of the five recency bands, in band order, zeros kept."""
    counts = view.groupBy("activity_window").agg(F.count(F.lit(1)).alias("customers"))
    bands = _label_table(view.sparkSession, "activity_window", K.ACTIVITY_WINDOWS)
    return (
        bands.join(counts, "activity_window", "left")
        .select("position", "activity_window", F.coalesce("customers", F.lit(0)).alias("customers"))
        .orderBy("position")
    )


def value_tier_share(view: DataFrame) -> DataFrame:
    """Rows in each of the four value tiers with their share of the view, zeros kept."""
    counts = view.groupBy("value_tier").agg(F.count(F.lit(1)).alias("n"))
    tiers = _label_table(view.sparkSession, "value_tier", K.VALUE_TIERS)
    joined = tiers.join(counts, "value_tier", "left").withColumn(
        "customers", F.coalesce("n", F.lit(0)).cast("long")
    )
    total = F.sum("customers").over(Window.partitionBy())
    return joined.select(
        "value_tier",
        "customers",
        percent_half_up(F.col("customers"), total, 2).alias("percentage"),
        "position",
    ).orderBy("position").drop("position")


def loyalty_funnel(view: DataFrame) -> DataFrame:
    """Stage counts in funnel order, each as a percent of the first stage present."""
    counts = view.groupBy("loyalty_pattern").agg(F.count(F.lit(1)).alias("customers"))
    stages = _label_table(view.sparkSession, "loyalty_pattern", K.LOYALTY_STAGES)
    joined = stages.join(counts, "loyalty_pattern", "inner")
    first = F.first("customers").over(
        Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return joined.select(
        "position",
        "loyalty_pattern",
        "customers",
        (F.col("customers") * 100.0 / first).alias("pct_of_first"),
    ).orderBy("position")


def segment_avg_spend(view: DataFrame) -> DataFrame:
    """Exact mean spend per segment, highest first."""
    return (
        view.groupBy("segment")
        .agg(mean_half_up(F.col("monetary"), 2).alias("avg_spend"))
        .orderBy(F.col("avg_spend").desc(), "segment")
    )


def tier_by_loyalty(view: DataFrame) -> DataFrame:
    """Rows and mean spend per (value tier, loyalty stage)."""
    return (
        view.groupBy("value_tier", "loyalty_pattern")
        .agg(F.count(F.lit(1)).alias("customers"), mean_half_up(F.col("monetary"), 2).alias("avg_spend"))
        .orderBy("value_tier", "loyalty_pattern")
    )


def histogram(view: DataFrame, column: str, cap: float, bins: int = K.HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of ``column < cap`` between the kept minimum and maximum.

    Bin numbers are computed with exact decimal arithmetic,
    ``least(floor((x - lo) * bins / (hi - lo)), bins - 1)``, or 0 when ``hi = lo``.
    Only non-empty bins are returned.
    """
    kept = view.filter(F.col(column) < cap).select(
        F.col(column).try_cast(MEASURE_DECIMAL).alias("x"), F.col(column).cast("double").alias("d")
    )
    if not kept.filter("x IS NULL").isEmpty():
        kept = kept.select(F.col("d").alias("x"))
    bounds = single_row(kept.agg(F.min("x").alias("lo"), F.max("x").alias("hi")), "lo", "hi")
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = hi - lo
    scaled = (F.col("x") - lo) * F.lit(bins).cast("decimal(4,0)")
    raw_bin = ((scaled - F.pmod(scaled, width)) / width).cast("long")
    bin_no = F.when(width == 0, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int")
    counted = kept.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("customers")).select(
        "bin", lo.alias("lo"), hi.alias("hi"), "customers"
    )
    step = (F.col("hi") - F.col("lo")) / bins
    return counted.select(
        "bin",
        (F.col("lo") + F.col("bin") * step).cast("double").alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * step).cast("double").alias("bin_end"),
        "customers",
    ).orderBy("bin")


def monetary_histogram(view: DataFrame, cap: float = K.MONETARY_HISTOGRAM_CAP) -> DataFrame:
    """Histogram of spend below ``cap``."""
    return histogram(view, "monetary", cap)


def frequency_histogram(view: DataFrame, cap: float = K.FREQUENCY_HISTOGRAM_CAP) -> DataFrame:
    """Histogram of purchase frequency below ``cap``."""
    return histogram(view, "frequency", cap)


def facet_options(df: DataFrame) -> DataFrame:
    """Values offered by the three filters: data segments, data countries, fixed tiers."""
    found = (
        df.select(
            F.inline(
                F.array(
                    F.struct(F.lit("segment").alias("facet"), F.col("segment").alias("value")),
                    F.struct(F.lit("country").alias("facet"), F.col("country").alias("value")),
                )
            )
        )
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    tiers = df.sparkSession.createDataFrame(
        [("tier", t) for t in K.VALUE_TIERS], "facet string, value string"
    )
    return found.unionByName(tiers).orderBy("facet", "value")


def top_countries(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most rows; NULL country left out."""
    counts = (
        view.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return top_k(counts, [F.col("customers").desc(), F.col("country").asc()], k).drop("position")


def preview_customers(view: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows by ID, then measures: ID, frequency, recency, monetary, segment."""
    order = [
        F.col("customer_id").asc_nulls_last(),
        F.col("recency").asc_nulls_last(),
        F.col("frequency").asc_nulls_last(),
        F.col("monetary").asc_nulls_last(),
        F.col("segment").asc_nulls_last(),
    ]
    picked = view.select("customer_id", "frequency", "recency", "monetary", "segment")
    return top_k(picked, order, k).select(
        "position", "customer_id", "frequency", "recency", "monetary", "segment"
    )


def sample_customers(view: DataFrame, k: int, seed: int, columns: Sequence[str]) -> DataFrame:
    """Exactly ``min(k, rows)`` rows without replacement, reproducible from ``seed``.

    Each row gets a 64-bit hash of the seed and its content; the ``k`` smallest hashes
    win (a distributed top-k). Every row has the same chance, and the choice depends only
    on the seed and the rows, not on partitioning or file order.
    """
    content = [F.col(c) for c in view.columns]
    key = F.xxhash64(F.lit(seed), *content)
    order = [key.asc(), *[c.asc_nulls_last() for c in content]]
    return view.orderBy(*order).limit(k).select(*columns)
