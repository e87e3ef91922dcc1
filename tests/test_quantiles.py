"""Bracketed exact quantiles equal the textbook definitions, ties and small inputs included."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from rfmlens.operators.quantiles import exact_quantiles

PROBS = (0.2, 0.25, 0.4, 0.5, 0.6, 0.75, 0.8)


def linear(xs, p):
    xs = sorted(xs)
    h = (len(xs) - 1) * p
    f = math.floor(h)
    c = min(f + 1, len(xs) - 1)
    return xs[f] + (h - f) * (xs[c] - xs[f])


def discrete(xs, p):
    xs = sorted(xs)
    n = len(xs)
    return next(v for v in xs if sum(1 for x in xs if x <= v) >= p * n - 1e-9)


def run(spark, groups, method, accuracy):
    rows = [(k, float(v)) for k, xs in groups.items() for v in xs]
    df = spark.createDataFrame(rows, "k string, v double")
    return {r.k: (r.n, r.quantiles) for r in exact_quantiles(df, "k", "v", PROBS, method, accuracy).collect()}


values = st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300)


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.sampled_from("abc"), values, min_size=1), st.sampled_from([10, 100, 100_000]))
def test_matches_brute_force(spark, groups, accuracy):
    lin = run(spark, groups, "linear", accuracy)
    disc = run(spark, groups, "discrete", accuracy)
    for k, xs in groups.items():
        assert lin[k][0] == len(xs)
        assert all(math.isclose(a, linear(xs, p), abs_tol=1e-9) for a, p in zip(lin[k][1], PROBS))
        assert disc[k][1] == [discrete(xs, p) for p in PROBS]


def test_many_distinct_values_with_a_coarse_sketch(spark):
    xs = [((i * 7919) % 10007) / 7.0 for i in range(20000)]
    got = run(spark, {"m": xs}, "linear", 50)["m"]
    assert all(math.isclose(a, linear(xs, p), rel_tol=1e-12) for a, p in zip(got[1], PROBS))
    got = run(spark, {"m": xs}, "discrete", 50)["m"]
    assert got[1] == [discrete(xs, p) for p in PROBS]
