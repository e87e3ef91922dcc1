"""Personal data in texts: strict rules, plus a span classifier taught by voting labelers.

Everything here is DataFrame functions. Strict patterns give the certain spans. Looser patterns
and strict matches that fail their checks are candidates; three labelers (form, gazetteer and
context) vote on all of them, expectation-maximisation estimates how reliable each labeler is
without any labelled data, and a logistic classifier learns from the estimated classes.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import written

KINDS = ("email", "ip", "card", "phone")

#: Values gathered in one array before they are set aside, and code points in a piece of a text.
BLOCK = 64
CHUNK = 1024

# A run of characters is tried from its first one only (or from where the last match ended):
# trying every later start would take quadratic time on long runs and find nothing new.
_MAIL_START = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
STRICT = {
    "email": _MAIL_START + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Spelled-out addresses such as "name (at) host (dot) org", and grouped numbers without a plus.
LOOSE = {
    "email": _MAIL_START + r" ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:[(\[]dot[)\]]|\.) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,4}\)?(?:[ .-]\(?[0-9]{2,4}\)?){2,5}(?![0-9A-Za-z]|[.-][0-9])",
}
#: A cheap test that must hold for a pattern to match at all.
NEEDS = {"email": r"@", "phone": r"+"}

BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"

#: Top-level domains, public network ranges, card issuers and calling codes in common use.
GAZETTEERS = {
    "email": r"(?i)[.)\] ](com|org|net|edu|gov|io|info|biz|de|fr|es|uk|it|nl|eu|us|ca|ch|at|be|pl|in|jp|cn|br|au)$",
    "ip": r"^(?!0*(0|10|127|22[4-9]|2[3-5][0-9])\.|192\.168\.|169\.254\.|172\.(1[6-9]|2[0-9]|3[01])\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[0134-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[235-9][0-9]{2})"
    r"|^\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
}
#: Words shortly before a span that speak for or against it.
CONTEXT_FOR = {
    "email": r"mail|contact|write|reach",
    "ip": r"\bip\b|host|server|login|address|client",
    "card": r"card|visa|credit|payment|account",
    "phone": r"phone|\btel|call|mobile|fax|sms|whatsapp",
}
CONTEXT_AGAINST = r"version|release|isbn|order|invoice|serial|tracking|part no|build"
CONTEXT_CHARS = 40

LABELERS = ("form", "gazetteer", "context")
EM_STEPS = 12


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    ordered = F.split(F.reverse(digits), "")

    def part(digit: Column, i: Column) -> Column:
        n = digit.cast("int")
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))

    total = F.aggregate(F.transform(ordered, part), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a strict pattern is kept."""
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(n.between(13, 19), luhn(_digits(value))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, each with the text between it and the one before."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(between.alias("before"), found.alias("value"))
    return F.filter(pairs, lambda p: p["value"].isNotNull())


def _running(values: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state before each value, when ``step`` is applied to them in turn from ``zero``.

    Every append copies an array, so states are gathered in blocks, and the blocks in a list of
    their own: the time stays in proportion to the number of values.
    """

    def one(a: Column, value: Column) -> Column:
        seen = F.concat(a["out"], F.array(a["state"]))
        return F.struct(step(a["state"], value).alias("state"), seen.alias("out"))

    def block(a: Column, held: Column) -> Column:
        begin = F.struct(a["state"].alias("state"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(
            held, begin, one, lambda r: F.struct(r["state"].alias("state"), F.concat(a["out"], F.array(r["out"])).alias("out"))
        )

    def all_blocks(held: Column) -> Column:
        last = F.floor((F.size(held) - 1) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(held, b * BLOCK + 1, F.lit(BLOCK)))
        begin = F.struct(zero.alias("state"), F.array().cast("array<array<int>>").alias("out"))
        return F.when(F.size(held) > 0, F.aggregate(blocks, begin, block, lambda r: F.flatten(r["out"]))).otherwise(
            F.array().cast("array<int>")
        )

    return _bound(values, all_blocks)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _starts(matches: Column) -> Column:
    """The code point at which each match starts."""
    ends = _running(matches, F.lit(0), lambda at, m: at + F.length(m["before"]) + F.length(m["value"]))
    placed = F.arrays_zip(matches.alias("match"), ends.alias("at"))
    return F.transform(placed, lambda p: p["at"] + F.length(p["match"]["before"]))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _candidate(kind: str, strict: bool, match: Column, start: Column) -> Column:
    value, before = match["value"], F.lower(F.right(match["before"], F.lit(CONTEXT_CHARS)))
    valid = _valid(kind, value) if strict else F.lit(False)
    known = (_digits(value) if kind == "card" else value).rlike(GAZETTEERS[kind])
    return F.struct(
        F.lit(kind).alias("kind"),
        start.alias("start"),
        (start + F.length(value)).alias("end"),
        valid.alias("certain"),
        (_vote(valid, ~valid) if strict else F.lit(0)).alias("form"),
        _vote(known, ~known).alias("gazetteer"),
        _vote(before.rlike(CONTEXT_FOR[kind]), before.rlike(CONTEXT_AGAINST)).alias("context"),
    )


def _plausible(kind: str, match: Column) -> Column:
    """Leaves out numbers far too short or long to be worth a vote."""
    n = F.length(_digits(match["value"]))
    if kind == "card":
        return n.between(13, 19)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _searched(text: Column, kind: str, strict: bool) -> Column:
    """``text``, or empty text where a cheap test shows that the pattern cannot match."""
    if strict and kind in NEEDS:
        return F.when(F.contains(text, F.lit(NEEDS[kind])), text).otherwise("")
    return F.when(text.rlike(r"[(\[]at[)\]]"), text).otherwise("") if kind == "email" else text


def _with_spans(docs: DataFrame, kind: str, strict: bool, name: str) -> DataFrame:
    """``docs`` with column ``name``: the candidates of one pattern."""
    pattern = (STRICT if strict else LOOSE)[kind]
    text = _searched(F.coalesce(docs["text"], F.lit("")), kind, strict)
    docs = docs.withColumn("_matches", _matches(text, pattern))
    placed = F.arrays_zip(F.col("_matches").alias("match"), _starts(F.col("_matches")).alias("start"))
    placed = F.filter(placed, lambda p: _plausible(kind, p["match"]))
    return docs.withColumn(name, F.transform(placed, lambda p: _candidate(kind, strict, p["match"], p["start"])))


def _apart() -> Column:
    """The spans of _strict, and those of _loose that overlap no certain one.

    In order of their starts, a span overlaps an earlier certain one if any of those ends after its
    start, and a later one if the next certain start comes before its end.
    """

    def tagged(name: str, loose: bool) -> Column:
        return F.transform(name, lambda s: F.struct(s["start"].alias("start"), F.lit(loose).alias("loose"), s.alias("span")))

    def pick(ordered: Column) -> Column:
        ends = _running(ordered, F.lit(0), lambda end, s: F.when(s["span"]["certain"], F.greatest(end, s["span"]["end"])).otherwise(end))
        last = F.lit(2**31 - 1)
        nexts = _running(F.reverse(ordered), last, lambda at, s: F.when(s["span"]["certain"], s["start"]).otherwise(at))
        around = F.arrays_zip(ordered.alias("s"), ends.alias("end"), F.reverse(nexts).alias("next"))
        alone = F.filter(around, lambda p: ~p["s"]["loose"] | ((p["end"] <= p["s"]["start"]) & (p["next"] >= p["s"]["span"]["end"])))
        return F.transform(alone, lambda p: p["s"]["span"])

    return _bound(F.array_sort(F.concat(tagged("_strict", False), tagged("_loose", True))), pick)


def add_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with _spans: all candidate spans of the text, each with its labelers' votes."""
    strict, loose = [f"_strict_{k}" for k in KINDS], [f"_loose_{k}" for k in LOOSE]
    for kind, name in zip(KINDS, strict):
        docs = _with_spans(docs, kind, True, name)
    for kind, name in zip(LOOSE, loose):
        docs = _with_spans(docs, kind, False, name)
    docs = docs.withColumn("_strict", F.concat(*strict)).withColumn("_loose", F.concat(*loose))
    docs = docs.withColumn("_spans", F.when(F.size("_loose") > 0, _apart()).otherwise(F.col("_strict")))
    return docs.drop("_strict", "_loose", "_matches", *strict, *loose)


def _posterior(prior: float, rates: dict[str, tuple[dict, dict]]) -> Column:
    """The chance that a candidate is personal data, given its votes and the labelers' rates."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, (real, other) in rates.items():
        for vote in (-1, 0, 1):
            odds += F.when(F.col(name) == vote, math.log(real[vote] / other[vote])).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def share(counts: dict[int, float]) -> dict[int, float]:
    """Counts as parts of their sum."""
    return {v: n / sum(counts.values()) for v, n in counts.items()}


def estimate_reliability(votes: DataFrame) -> tuple[float, dict[str, tuple[dict, dict]]]:
    """Expectation-maximisation over counted vote patterns: (prior, rates of each vote per class).

    ``votes`` has one row per distinct pattern with its count n, so a step costs the same for
    any number of documents. Twenty made-up votes per labeler, mostly right ones, keep rates
    defined where one class is missing from the data.
    """
    start = {-1: 4.0, 0: 6.0, 1: 10.0}
    believed = {1: start, 0: {-v: n for v, n in start.items()}}
    prior, rates = 0.5, {}
    for _ in range(EM_STEPS):
        rates = rates or {name: (share(believed[1]), share(believed[0])) for name in LABELERS}
        weighed = votes.withColumn("p", _posterior(prior, rates))
        sums = [F.sum(F.col("n") * F.col("p")).alias("real"), F.sum("n").alias("all")]
        for name in LABELERS:
            for v in (-1, 0, 1):
                held = F.when(F.col(name) == v, F.col("n")).otherwise(0)
                sums += [F.sum(held * F.col("p")).alias(f"{name}{v}1"), F.sum(held * (1 - F.col("p"))).alias(f"{name}{v}0")]
        got = weighed.agg(*sums).first()
        if not got["all"]:
            break
        prior = (got["real"] + 1) / (got["all"] + 2)
        rates = {
            name: tuple(share({v: got[f"{name}{v}{c}"] + believed[c][v] for v in (-1, 0, 1)}) for c in (1, 0))
            for name in LABELERS
        }
    return prior, rates


def _features(of: Column) -> list[Column]:
    kinds = [(of["kind"] == k).cast("double") for k in KINDS]
    return kinds + [(of[name] == v).cast("double") for name in LABELERS for v in (-1, 1)]


def train_classifier(spans: DataFrame) -> tuple[float, list[float]]:
    """(intercept, weights) of the span classifier, from every candidate in column _spans."""
    one = spans.select(F.explode("_spans").alias("s")).select("s.kind", *(f"s.{n}" for n in LABELERS))
    votes = written(one.groupBy("kind", *LABELERS).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "votes")
    prior, rates = estimate_reliability(votes)
    weighed = votes.withColumn("p", _posterior(prior, rates))
    row = F.struct("kind", *LABELERS)
    named = [c.alias(f"x{i}") for i, c in enumerate(_features(row))]
    real = weighed.select(*named, F.lit(1.0).alias("y"), (F.col("n") * F.col("p")).alias("w"))
    other = weighed.select(*named, F.lit(0.0).alias("y"), (F.col("n") * (1 - F.col("p"))).alias("w"))
    rows = real.unionByName(other)
    if votes.isEmpty():
        return 0.0, [0.0] * len(named)
    vectors = VectorAssembler(inputCols=[f"x{i}" for i in range(len(named))], outputCol="x").transform(rows)
    fit = LogisticRegression(featuresCol="x", labelCol="y", weightCol="w", regParam=1e-3, maxIter=50).fit(vectors)
    return float(fit.intercept), [float(w) for w in fit.coefficients]


def find_personal_data(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Spans of personal data in every text of ``docs`` (doc_id, text, ...).

    Columns: those of ``carry``, and _spans, an array of (rank, start, end, kind, certain) in the order
    of ``KINDS`` and then by start; positions count code points, ends are exclusive. ``certain``
    spans passed the strict rules and are always there; the others were added by the classifier
    and overlap none of them. NULL and empty texts have no spans; repeated rows repeat theirs.
    """
    found = add_candidates(docs.select(*carry, *({"text"} - set(carry))))
    found = written(found.select(*carry, "_spans"), "spans")
    intercept, weights = train_classifier(found)

    def kept(s: Column) -> Column:
        score = reduce(lambda a, b: a + b, (w * x for w, x in zip(weights, _features(s))), F.lit(intercept))
        return s["certain"] | (score > 0)

    def plain(s: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
        return F.struct(rank.alias("rank"), *(s[n].alias(n) for n in ("start", "end", "kind", "certain")))

    return found.withColumn("_spans", F.array_sort(F.transform(F.filter("_spans", kept), plain)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as <email>."""
    whole = docs.select(docs["text"].alias("text"), F.struct(*(docs[c].alias(c) for c in docs.columns)).alias("_row"))
    found = find_personal_data(whole, ("text", "_row"))
    text = F.when(F.size("_spans") > 0, _redacted()).otherwise(F.col("text"))
    return found.select(*((text if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns))


def _redacted() -> Column:
    """The text with the kinds of _spans in their place; a span that begins within another one goes with it."""
    by_place = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cut(chunks: Column, a: Column, b: Column) -> Column:
        """Code points ``a`` to ``b``, found without reading the text from its beginning."""
        first = F.floor(a / CHUNK).cast("int")
        held = F.slice(chunks, first + 1, F.floor(b / CHUNK).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), a - first * CHUNK + 1, b - a)

    def replaced(spans: Column, chunks: Column) -> Column:
        covered = _running(spans, F.lit(0), lambda at, s: F.greatest(at, s["end"]))
        placed = F.filter(F.arrays_zip(spans.alias("s"), covered.alias("at")), lambda p: p["s"]["start"] >= p["at"])
        parts = F.transform(placed, lambda p: F.concat(cut(chunks, p["at"], p["s"]["start"]), F.lit("<"), p["s"]["kind"], F.lit(">")))
        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), cut(chunks, end, F.length("text")))

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return _bound(by_place, lambda spans: _bound(chunks, lambda c: replaced(spans, c)))
