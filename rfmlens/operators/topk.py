"""Top-k selection with a stable, fully specified order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(top: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Numbers the rows of an already limited result 1, 2, ... in ``order``.

    Only for results cut to a few rows by ``limit``: the window gathers them in one task.
    """
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their ``position``.

    ``orderBy`` followed by ``limit`` plans as a top-k: every partition keeps its best
    ``k`` rows and only those reach the final merge.
    """
    return with_position(df.orderBy(*order).limit(k), order)
