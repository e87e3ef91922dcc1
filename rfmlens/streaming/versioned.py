"""Append-only, per-batch versions of a table, safe under micro-batch replays.

Each attempt at writing a micro-batch goes to a new folder ``data/batch_id=<n>/attempt=<id>``
and, once its files are complete, appends one row ``(batch_id, attempt)`` to ``commits``.
Readers keep one committed attempt per batch. A batch replayed after a failure only adds an
identical attempt, so nothing is ever overwritten or removed, and an attempt cut short
before its commit row is never read.
"""

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DATA = "data"
COMMITS = "commits"


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Writes one micro-batch's rows as a new attempt and records its commit."""
    attempt = "a" + uuid.uuid4().hex
    target = os.path.join(table_dir, DATA, f"batch_id={batch_id}", f"attempt={attempt}")
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    commit = df.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
    commit.coalesce(1).write.mode("append").parquet(os.path.join(table_dir, COMMITS))


def last_committed(spark: SparkSession, table_dir: str, before: int) -> int:
    """The last committed batch earlier than ``before``; -1 if there is none."""
    try:
        commits = spark.read.parquet(os.path.join(table_dir, COMMITS))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    return commits.filter(F.col("batch_id") < before).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]


def read_committed(
    spark: SparkSession,
    table_dir: str,
    schema: StructType | None = None,
    first: int = 0,
    last: int | None = None,
) -> DataFrame:
    """Rows of the committed batches ``first`` to ``last``, one attempt per batch, with ``batch_id``.

    With the rows' ``schema``, batches that wrote no rows, and so no files, read as empty.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema]).add("batch_id", "long").add("attempt", "string"))
    data = reader.parquet(os.path.join(table_dir, DATA)).filter(F.col("batch_id") >= first)
    if last is not None:
        data = data.filter(F.col("batch_id") <= last)
    chosen = (
        spark.read.parquet(os.path.join(table_dir, COMMITS))
        .groupBy("batch_id")
        .agg(F.min("attempt").alias("attempt"))
    )
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")
