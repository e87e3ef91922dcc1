"""Customer clusters against every possible split of a few made-up customers."""

import itertools
import random

import numpy as np
import pytest

from rfmlens.operators import clusters

AXES = ["_x", "_y", "_z"]


def cost(points, labels):
    parts = [points[labels == c] for c in set(labels.tolist())]
    return sum(((p - p.mean(0)) ** 2).sum() for p in parts)


def customers(spark, rows):
    schema = "customer_id long, recency int, frequency long, monetary double"
    return clusters.standard_points(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("seed", range(3))
def test_cost_is_close_to_the_best_split(spark, seed):
    pick = random.Random(seed)
    rows = [(i, pick.randint(0, 700), pick.randint(1, 40), round(pick.uniform(-50, 9000), 2)) for i in range(9)]
    points = customers(spark, rows)
    places = {r.customer_id: [r[a] for a in AXES] for r in points.collect()}
    found = {r.customer_id: r.cluster for r in clusters.customer_clusters(points).collect()}
    at, labels = np.array([places[i] for i in range(9)]), np.array([found[i] for i in range(9)])
    splits = (np.array(s) for s in itertools.product(range(4), repeat=9) if s[0] == 0 and len(set(s)) == 4)
    assert set(labels.tolist()) == {1, 2, 3, 4}
    assert cost(at, labels) <= 1.05 * min(cost(at, s) for s in splits) + 1e-9
    spend = [np.mean([r[3] for r in rows if found[r[0]] == c]) for c in (1, 2, 3, 4)]
    assert spend == sorted(spend, reverse=True)


def test_many_customers_reach_the_cost_of_planted_groups(spark):
    pick = np.random.default_rng(1)
    centres = [(30, 3, 9), (400, 1, 5), (600, 2, 8), (100, 1, 3)]
    rows, planted = [], []
    for i in range(4000):
        group = i % 4 if i % 50 else 0
        r, f, m = centres[group]
        rows.append((i, int(r + pick.normal(0, 25)), int(np.exp(f + pick.normal(0, 0.2))), float(np.exp(m + pick.normal(0, 0.3)))))
        planted.append(group)
    points = customers(spark, rows)
    places = np.array([[r[a] for a in AXES] for r in points.orderBy("customer_id").collect()])
    labels = np.array([r.cluster for r in clusters.customer_clusters(points).orderBy("customer_id").collect()])
    assert cost(places, labels) <= 1.001 * cost(places, np.array(planted))


@pytest.mark.parametrize(("rows", "expected"), [
    ([], {}),
    ([(1, 5, 2, 3.0)], {1: 1}),
    ([(1, 5, 2, 3.0), (2, 5, 2, 3.0), (3, 9, 2, 30.0)], {1: 2, 2: 2, 3: 1}),
    ([(1, 5, 2, -3.0), (2, 5, 2, 0.0)], {1: 1, 2: 1}),
])
def test_few_different_points(spark, rows, expected):
    assert {r.customer_id: r.cluster for r in clusters.customer_clusters(customers(spark, rows)).collect()} == expected
