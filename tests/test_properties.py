"""Property tests: parsing and rounding against plain-Python statements of the rules."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rfmlens.functions.parse import parse_double, parse_int
from rfmlens.functions.rounding import mean_half_up, percent_half_up, whole_ratio_half_up

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_parse(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return None if v in (float("inf"), float("-inf")) else v


def python_int(text):
    v = python_parse(text)
    if v is None:
        return None
    t = int(v)
    return t if -(2**31) <= t < 2**31 else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{0,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,3})?[ \t]{0,2}\Z"),
    st.sampled_from(["", "NULL", "null", "N/A", "NaN", "-", "oops", "1,234.50", "Infinity", "1e400", "1.5d", "0x10"]),
    st.text(max_size=6),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(parse_double(F.col("t")).alias("d"), parse_int(F.col("t")).alias("i")).collect()
    assert [r.d for r in got] == [python_parse(v) for v in values]
    assert [r.i for r in got] == [python_int(v) for v in values]


def half_up(value: Decimal, places: int) -> float:
    q = Decimal(1).scaleb(-places)
    return float(value.quantize(q, rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-100000, max_value=100000, places=2, allow_nan=False), min_size=1, max_size=30))
def test_mean_half_up_is_exact(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = df.agg(mean_half_up(F.col("x"), 2).alias("m"), mean_half_up(F.col("x"), 1).alias("m1")).first()
    exact = sum(values, Decimal(0)) / len(values)
    assert got.m == half_up(exact, 2)
    assert got.m1 == half_up(exact, 1)


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=10**9), st.integers(min_value=1, max_value=10**9))
def test_percentages_are_exact(spark, part, extra):
    whole = part + extra
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    got = df.select(
        percent_half_up(F.col("p"), F.col("w"), 2).alias("pct"),
        whole_ratio_half_up(F.col("p") * 100, F.col("w")).alias("whole"),
    ).first()
    exact = Decimal(100 * part) / Decimal(whole)
    assert got.pct == half_up(exact, 2)
    assert got.whole == int(exact.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-2.5,), (0.125,)], "x double")
    got = [r[0] for r in df.select(mean_half_up(F.col("x"), 2)).collect()]
    assert got == [-0.46]
    ties = spark.createDataFrame([(1, 8), (1, 200)], "p long, w long")
    assert [r[0] for r in ties.select(percent_half_up(F.col("p"), F.col("w"), 1)).collect()] == [12.5, 0.5]
