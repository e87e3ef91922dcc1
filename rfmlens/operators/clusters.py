"""Natural groups of customers: k-means on recency, frequency and spend.

One run of k-means can end in a poor split, and many runs over all customers are dear. So the
customers are first summed up in ``FINE`` small clusters, which the usual algorithm places well
enough. Splits of those few weighted points are searched from many starts, and the best one is
then improved on all customers until it stops getting better.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.operators.anomaly import single_row

CLUSTERS = 4
FINE = 400
STARTS = 200
#: Passes over all customers end when one lowers the cost by less than this share.
ENOUGH = 1e-4
AXES = ("_x", "_y", "_z")


def standard_points(customers: DataFrame) -> DataFrame:
    """``customers`` with three coordinates: recency and the logarithms of frequency and spend.

    Each has mean 0 and sample deviation 1, or is 0 for everybody if all values are equal.
    """
    spend = F.greatest(F.col("monetary"), F.lit(0.0))
    raw = (F.col("recency").cast("double"), F.log1p("frequency"), F.log1p(spend))
    stats = customers.agg(
        *(F.avg(x).alias(f"mean{a}") for a, x in zip(AXES, raw)),
        *(F.stddev_samp(x).alias(f"sd{a}") for a, x in zip(AXES, raw)),
    )
    found = single_row(stats, *stats.columns)

    def scaled(axis: str, x: Column) -> Column:
        deviation = found.getField(f"sd{axis}")
        return F.when(deviation > 0, (x - found.getField(f"mean{axis}")) / deviation).otherwise(0.0)

    return customers.withColumns({a: scaled(a, x) for a, x in zip(AXES, raw)})


def summary_points(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """At most ``FINE`` places and the customers at each: all different points, or small clusters."""
    sums = [F.count(F.lit(1)).alias("n"), *(F.avg(a).alias(f"mean{a}") for a in AXES)]
    if points.select(*AXES).distinct().limit(FINE + 1).count() <= FINE:
        rows = points.groupBy(*AXES).agg(*sums)
    else:
        vectors = VectorAssembler(inputCols=list(AXES), outputCol="_at").transform(points)
        fine = KMeans(k=FINE, featuresCol="_at", predictionCol="_fine", seed=1, initSteps=5, maxIter=5)
        rows = fine.fit(vectors).transform(vectors).groupBy("_fine").agg(*sums)
    found = np.array([[r["n"], *(r[f"mean{a}"] for a in AXES)] for r in rows.collect()]).reshape(-1, 1 + len(AXES))
    found = found[np.lexsort(found.T)]
    return found[:, 1:], found[:, 0]


def _distances(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((places[:, None] - centres[None]) ** 2).sum(2)


def best_centres(places: np.ndarray, weights: np.ndarray, clusters: int, starts: int = STARTS) -> np.ndarray:
    """The centres of the cheapest split of weighted places found from ``starts`` random starts."""
    pick, best = np.random.default_rng(5), (np.inf, None)
    for _ in range(starts):
        centres = places[pick.choice(len(places), 1, p=weights / weights.sum())]
        while len(centres) < clusters:  # far places are the likelier next centres
            far = weights * _distances(places, centres).min(1)
            centres = np.vstack((centres, places[pick.choice(len(places), p=far / far.sum())]))
        cost = np.inf
        while True:
            apart = _distances(places, centres)
            new = float((weights * apart.min(1)).sum())
            if new >= cost:
                break
            cost, belongs = new, apart.argmin(1)
            member = (belongs == np.arange(clusters)[:, None]) * weights
            size = member.sum(1, keepdims=True)
            centres = np.where(size > 0, member @ places / np.maximum(size, 1), centres)
        if cost < best[0]:
            best = cost, centres
    return best[1]


def nearest(centres: np.ndarray) -> Column:
    """The number (from 1) of the centre nearest to a point."""
    apart = F.array(*(sum(((F.col(a) - float(x)) ** 2 for a, x in zip(AXES, c)), F.lit(0.0)) for c in centres))
    return F.array_position(apart, F.array_min(apart))


def _split(points: DataFrame, centres: np.ndarray) -> tuple[float, np.ndarray, list[float]]:
    """What a split by nearest centre costs, its means, and the mean spend in each cluster."""
    square = sum((F.col(a) ** 2 for a in AXES), F.lit(0.0))
    sums = [F.count(F.lit(1)).alias("n"), F.sum(square).alias("square"), F.avg("monetary").alias("monetary")]
    by_cluster = points.groupBy(nearest(centres).alias("c")).agg(*sums, *(F.avg(a).alias(f"mean{a}") for a in AXES))
    rows = sorted(by_cluster.collect(), key=lambda r: r["c"])
    means = np.array([[r[f"mean{a}"] for a in AXES] for r in rows])
    cost = sum(r["square"] - r["n"] * float(m @ m) for r, m in zip(rows, means))
    return cost, means, [r["monetary"] for r in rows]


def customer_clusters(points: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Each customer's cluster, numbered from 1 by mean spend, highest first.

    ``points`` comes from :func:`standard_points` and is read a few times, so store it first.
    There are fewer clusters only if there are fewer different points. The driver holds
    ``FINE`` places and one row per cluster.
    """
    columns = ("customer_id", "recency", "frequency", "monetary")
    places, weights = summary_points(points)
    if not len(places):
        return points.select(*columns, F.lit(0).alias("cluster"))
    centres = best_centres(places, weights, min(clusters, len(places)))
    cost, means, spend = _split(points, centres)
    while True:
        new_cost, new_means, new_spend = _split(points, means)
        if len(new_means) < len(means) or new_cost >= cost:
            break
        enough = cost - new_cost <= ENOUGH * cost
        centres, cost, means, spend = means, new_cost, new_means, new_spend
        if enough:
            break
    order = sorted(range(len(spend)), key=lambda c: (-spend[c], *means[c]))
    numbers = F.array(*(F.lit(order.index(c) + 1) for c in range(len(spend))))
    return points.select(*columns, F.element_at(numbers, nearest(centres).cast("int")).alias("cluster"))
