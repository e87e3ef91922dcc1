"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

All steps are DataFrame functions. Text is read once, for five counts per document; the outlier
estimates work on those counts alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import written

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Part of each group that is taken to be sound when its centre and spread are estimated.
SUPPORT = 0.6
#: Concentration steps of the covariance estimate.
STEPS = 4
#: The chi-square value, for four dimensions, below which ``SUPPORT`` of normal vectors lie.
SUPPORT_DISTANCE = 4.045
#: Squared distance beyond which a document is rejected. Real statistics have heavier tails than
#: a normal distribution, so this lies far outside its 99.9th percentile (18.5).
CUTOFF = 60.0
#: The smallest spread allowed per dimension: without it, a group whose documents mostly have no
#: symbols at all would reject any document with one.
FLOORS = (0.45, 0.03, 0.1, 0.15)
#: Small groups lean on the floors, as if so many documents more had just that spread.
PRIOR_ROWS = 20
#: A group with fewer documents cannot show what is usual in it, so all documents of its language do.
MIN_ROWS = 2 * len(FLOORS) + 2
#: Parts into which every group's rows are dealt when they are joined to the group's estimates.
PARTS = 64


def _counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the five counts of each text, and _lines, its lines with a word."""
    text = F.coalesce(docs["text"], F.lit(""))
    docs = docs.withColumn("_words", F.filter(F.split(text, SPACES), lambda w: w != ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumn("_lines", lines)
    windows = F.transform(
        "_words", lambda w, i: F.xxhash64(w, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2))
    )
    docs = docs.withColumn("_windows", F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    docs = docs.withColumn("_placed", F.when(repeats, placed))
    return docs.select(
        "*",
        F.size("_words").cast("long").alias("_n_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("_word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("_n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_n_dup_lines"),
        F.coalesce(_covered(F.col("_placed")), F.lit(0)).cast("long").alias("_n_repeat_words"),
    )


def _covered(placed: Column) -> Column:
    """Words covered by 3-word windows that occur more than once; ``placed`` is sorted by window."""

    def same(i: Column) -> Column:
        return F.get(placed, i)["h"]

    repeated = F.filter(placed, lambda p, i: (p["h"] == same(i + 1)) | ((i > 0) & (p["h"] == same(i - 1))))
    places = F.sort_array(F.transform(repeated, lambda p: p["i"]))
    none = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(
        places,
        none,
        lambda a, i: F.struct(i.alias("last"), (a["words"] + F.least(i - a["last"], F.lit(3))).alias("words")),
        lambda a: a["words"],
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _vector() -> list[Column]:
    """The transformed statistics: word length, symbols, repeated lines and repeated words."""
    words = F.greatest(F.col("_n_words"), F.lit(1))
    return [
        F.col("_word_chars") / words,
        F.sqrt(F.col("_n_symbols") / words),
        F.col("_n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)),
        F.col("_n_repeat_words") / words,
    ]


D = len(FLOORS)


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and lower-triangular root of the covariance of x0, x1, ... per group."""
    pairs = [(i, j) for i in range(D) for j in range(i + 1)]
    sums = [F.avg(f"x{i}").alias(f"m{i}") for i in range(D)]
    sums += [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs]
    out = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("n"), *sums)
    for i, j in pairs:
        cov = F.col(f"c{i}{j}") * F.col("n") / (F.col("n") + PRIOR_ROWS)
        if i == j:
            cov += FLOORS[i] ** 2
        for k in range(j):
            cov -= F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        out = out.withColumn(f"l{i}{j}", F.sqrt(cov) if i == j else cov / F.col(f"l{j}{j}"))
    return out.select("_group", *(f"m{i}" for i in range(D)), *(f"l{i}{j}" for i, j in pairs))


def _with_estimates(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with their group's row of ``estimates``, repeated per part so that no task gets a whole group."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part")
    return rows.join(estimates.select("*", parts), ["_group", "_part"])


def _distance(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """``rows`` with distance, the squared Mahalanobis distance from their group's centre."""
    out = _with_estimates(rows, centres)
    for i in range(D):
        z = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            z -= F.col(f"l{i}{j}") * F.col(f"z{j}")
        out = out.withColumn(f"z{i}", z / F.col(f"l{i}{i}"))
    return out.select(*rows.columns, sum(F.col(f"z{i}") ** 2 for i in range(D)).alias("distance"))


def _support(near: DataFrame) -> DataFrame:
    """Per group, the distance within which ``SUPPORT`` of its rows lie."""
    return near.groupBy("_group").agg(F.percentile_approx("distance", SUPPORT, 1000).alias("reach"))


def outlier_distance(rows: DataFrame) -> DataFrame:
    """``rows`` (_group, _part, x0, x1, ...) with distance from a minimum-covariance-determinant fit.

    Starts from medians, then repeats: take the nearest ``SUPPORT`` of each group and estimate
    centre and covariance from those alone. Each repeat lowers the covariance determinant, so
    outliers drop out of the estimate. Only partial aggregates per group are shuffled.
    """
    medians = [F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(D)]
    centre = rows.groupBy("_group").agg(*medians)
    flat = [F.lit(FLOORS[i] if i == j else 0.0).alias(f"l{i}{j}") for i in range(D) for j in range(i + 1)]
    centre = written(centre.select("*", *flat), "centres")
    for _ in range(STEPS):
        near = _distance(rows, centre)
        inner = _with_estimates(near, _support(near)).filter("distance <= reach")
        centre = written(_moments(inner), "centres")
    near = _distance(rows, centre)
    scale = F.greatest(F.col("reach") / SUPPORT_DISTANCE, F.lit(1.0))
    return _with_estimates(near, _support(near)).withColumn("distance", F.col("distance") / scale)


def _with_languages(rows: DataFrame) -> DataFrame:
    """``rows`` of the groups to fit, with _judged: whether the row's verdict comes from that group.

    A row counts in its own group and in that of its language; small groups are not fitted.
    """
    sizes = written(rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")), "sizes")
    small = F.col("_size") < MIN_ROWS
    sized = _with_estimates(rows, sizes)
    language = F.concat(F.lit("\x03"), F.substring_index("_group", "\x01", 1))
    wide = sized.withColumn("_judged", small).withColumn("_group", language)
    return sized.filter(~small).withColumn("_judged", F.lit(True)).unionByName(wide)


def judge_quality(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang, source, ...).

    Columns: those of ``carry``, the five ``COUNTS``, base_failed (too short, or mostly repeated
    three-word windows), distance and kept. Documents that pass the fixed limits are kept unless
    their distance exceeds ``CUTOFF``; the estimates are made per language and source over all
    documents that pass, NULL being a language or source of its own. Where these are fewer than
    ``MIN_ROWS``, the estimates of the whole language hold. NULL text has no words.
    """
    columns = list(dict.fromkeys([*carry, "text", "lang", "source"]))
    counted = _counts(docs.select(*columns))
    group = F.concat_ws("\x01", *(F.coalesce(docs[c].cast("string"), F.lit("\x02")) for c in ("lang", "source")))
    part = F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int").alias("_part")
    counted = counted.select(*carry, group.alias("_group"), part, F.size("_lines").alias("_n_lines"), *(f"_{c}" for c in COUNTS))
    counted = written(counted, "quality")
    words, repeated = F.col("_n_words"), F.col("_n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    rows = counted.select("*", failed.alias("_failed"), *(x.alias(f"x{i}") for i, x in enumerate(_vector())))
    counts = [F.col(f"_{c}").alias(c) for c in COUNTS]
    sound = outlier_distance(_with_languages(rows.filter(~failed))).filter("_judged")
    sound = sound.select(*carry, *counts, F.lit(False).alias("base_failed"), "distance", (F.col("distance") <= CUTOFF).alias("kept"))
    rest = rows.filter(failed).select(
        *carry, *counts, F.lit(True).alias("base_failed"), F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")
    )
    return sound.unionByName(rest)
