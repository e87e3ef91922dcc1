"""Connected components of a graph held as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import written


def _point_to_least(edges: DataFrame) -> DataFrame:
    """For edges (node, near): hang every ``near``, and the node, on the node's least neighbour."""
    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return edges.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    hung = _point_to_least(both).filter("near > node")
    return hung.select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    hung = _point_to_least(edges)
    moved = hung.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
    return moved.filter("node > near").distinct()


def _signature(edges: DataFrame):
    mark = F.xxhash64("node", "near").cast("decimal(38,0)")
    return edges.agg(F.count(F.lit(1)), F.sum(mark)).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``edges`` but the roots: the least node it reaches.

    ``edges`` has columns node and near, both integers; direction, repeats and loops do not
    matter. Alternating large-star and small-star steps turn each component into a star around
    its least node in a logarithmic number of rounds, whatever the component's shape. All steps
    are joins and partial aggregates, so no task or driver holds a component.
    """
    edges = edges.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    edges = written(edges.filter("node > near").distinct(), "components")
    before = _signature(edges)
    while before[0]:
        edges = written(_small_star(_large_star(edges)), "components")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("near").alias("root"))
