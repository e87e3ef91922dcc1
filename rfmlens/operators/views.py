"""Evaluating saved dashboard selections in one job.

A saved view holds three facet lists (NULL means all) and an ID search. Customer rows are
first reduced to one row per (segment, country, tier) with partial sums, so matching views
touches those groups only; each distinct ID search is tried once per customer and then
counted per group in the same way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens import constants as K
from rfmlens.functions import labels
from rfmlens.functions.rounding import MEASURE_DECIMAL, ratio_half_up, whole_ratio_half_up
from rfmlens.operators.anomaly import single_row

# Distinct searches are dealt into blocks of about this many, which every customer row meets.
SEARCHES_PER_BLOCK = 256
# Copies of each block, so that the rows meeting it spread over as many tasks.
PARTS = 64
FACETS = ("segment", "country", "value_tier")


def regex_compiles(pattern: Column) -> Column:
    """True when a search pattern is valid for Spark's own matcher (NULL and empty are valid)."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    return F.when(pattern.isNull() | (pattern == ""), True).otherwise(compiled.isNotNull())


def _in_list(values: Column, value: Column) -> Column:
    """NULL list matches everything; otherwise exact membership, NULL value in no list."""
    return values.isNull() | F.coalesce(F.array_contains(values, value), F.lit(False))


def _kept_by(groups: DataFrame, views: DataFrame, *on: str) -> DataFrame:
    """``groups`` with each view whose facets keep them and whose ``on`` columns are equal.

    An equality join on the segment; views without a segment list join on a key of their own.
    """
    any_segment = F.lit("*")
    offered = F.array_compact(F.array(any_segment, F.concat(F.lit("="), "segment")))
    listed = F.transform(F.array_distinct(F.array_compact("segments")), lambda s: F.concat(F.lit("="), s))
    wanted = F.when(F.col("segments").isNull(), F.array(any_segment)).otherwise(listed)
    asking = views.select("view_id", "countries", "tiers", *on, F.explode(wanted).alias("_key"))
    pairs = groups.select("*", F.explode(offered).alias("_key")).join(asking, ["_key", *on])
    return pairs.filter(
        _in_list(F.col("countries"), F.col("country")) & _in_list(F.col("tiers"), F.col("value_tier"))
    )


def saved_view_kpis(view: DataFrame, views: DataFrame) -> DataFrame:
    """The six headline figures of every saved view's facet selection, one row per view."""
    exact = F.col("monetary").try_cast(MEASURE_DECIMAL)
    groups = view.groupBy(*FACETS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(exact).alias("spend"),
        F.count(exact).alias("n_exact"),
        F.sum("monetary").alias("any_spend"),
        F.count_if(F.col("segment") == K.LOYAL_SEGMENT).alias("loyal"),
        F.count_if(F.col("segment").isin(list(K.AT_RISK_SEGMENTS))).alias("at_risk"),
        F.count_if(labels.is_flagged(F.col("anomaly_flag"))).alias("flagged"),
    )
    sums = ("n_exact", "spend", "any_spend", "loyal", "at_risk", "flagged")
    matched = _kept_by(groups, views).groupBy("view_id").agg(
        F.sum("n").alias("customers"), F.count_distinct("country").alias("countries"), *(F.sum(c).alias(c) for c in sums)
    )
    # A value too large for an exact sum has no pence to lose, so the mean is then a double's.
    mean = F.when(
        F.col("n_exact") == F.col("customers"), ratio_half_up(F.col("spend"), F.col("customers"), 2)
    ).otherwise(F.round(F.col("any_spend") / F.col("customers"), 2))
    zero = F.lit(0).cast("long")
    return (
        views.select("view_id")
        .join(matched, "view_id", "left")
        .select(
            "view_id",
            F.coalesce("customers", zero).alias("customers"),
            F.coalesce("countries", zero).alias("countries"),
            mean.alias("avg_spend"),
            F.coalesce("loyal", zero).alias("loyal"),
            F.coalesce("at_risk", zero).alias("at_risk"),
            whole_ratio_half_up(F.col("flagged") * 100, F.col("customers")).alias(
                "anomaly_rate_pct"
            ),
        )
        .orderBy("view_id")
    )


def _found_by_search(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Rows per facet group and search whose customer ID the search finds.

    ``searches`` holds distinct, non-empty patterns; invalid ones find nothing. They travel in
    blocks of bounded size, and each block meets every row once.
    """
    blocks_needed = F.greatest(F.ceil(F.count(F.lit(1)) / SEARCHES_PER_BLOCK), F.lit(1)).cast("int")
    n_blocks = single_row(searches.agg(blocks_needed.alias("n")), "n").getField("n")
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part")
    blocks = (
        searches.filter(regex_compiles(F.col("search")))
        .withColumn("_block", F.pmod(F.xxhash64("search"), n_blocks).cast("int"))
        .groupBy("_block")
        .agg(F.collect_list("search").alias("_searches"))
        .select("*", parts)
    )
    id_text = F.col("customer_id").cast("string")
    dealt = rows.select(
        *FACETS,
        id_text.alias("_id"),
        F.pmod(F.xxhash64("customer_id"), F.lit(PARTS)).cast("int").alias("_part"),
        F.sequence(F.lit(0), n_blocks - 1).alias("_blocks"),
    ).withColumn("_block", F.explode("_blocks"))
    finding = F.filter("_searches", lambda search: F.rlike(F.col("_id"), search))
    found = dealt.join(blocks, ["_block", "_part"]).select(*FACETS, F.explode(finding).alias("search"))
    return found.groupBy(*FACETS, "search").agg(F.count(F.lit(1)).alias("n"))


def saved_view_coverage(labelled: DataFrame, views: DataFrame) -> DataFrame:
    """Per saved view: rows its facets keep, rows its ID search then shows, and all rows.

    ``total`` counts every labelled row (NULL tiers included). A search that is not a valid
    regular expression gives a NULL ``shown``. Customers are counted per facet group and
    search first, and views meet only those counts.
    """
    total = single_row(labelled.agg(F.count(F.lit(1)).alias("n")), "n").getField("n")
    rows = labelled.filter(F.col("value_tier").isNotNull())
    valid = regex_compiles(F.col("search"))
    searches = views.filter(F.col("search") != "").select("search").distinct()
    everyone = rows.groupBy(*FACETS).agg(F.count(F.lit(1)).alias("n")).withColumn("search", F.lit(""))
    counts = everyone.unionByName(_found_by_search(rows, searches))
    own = F.coalesce("search", F.lit(""))
    asked = views.withColumn("search", F.explode(F.array_distinct(F.array(F.lit(""), own))))
    per_search = _kept_by(counts, asked, "search").groupBy("view_id").agg(
        F.sum(F.when(F.col("search") == "", F.col("n"))).alias("faceted"),
        F.sum(F.when(F.col("search") != "", F.col("n"))).alias("found"),
    )
    zero = F.lit(0).cast("long")
    shown = F.when(own == "", F.coalesce("faceted", zero)).when(valid, F.coalesce("found", zero))
    return (
        views.select("view_id", "search")
        .join(per_search, "view_id", "left")
        .select("view_id", F.coalesce("faceted", zero).alias("faceted"), shown.alias("shown"), total.alias("total"))
        .orderBy("view_id")
    )
