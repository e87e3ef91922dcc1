"""Customer counts per segment, maintained while customer-file rows stream in.

The count is a streaming aggregation whose state Spark keeps in the checkpoint, so a
restart resumes without losing or double counting rows. After each micro-batch the whole
(small) counts table is appended as a new committed version (see
:mod:`rfmlens.streaming.versioned`), and readers take the latest committed batch.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rfmlens.operators.clean import valid_segment
from rfmlens.streaming.versioned import read_committed, write_batch

COUNTS = "segment_counts"


def _write_counts(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out_dir, COUNTS), batch_id)

    return write


def start_segment_counts_stream(rows: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Starts the stream counting rows per segment that the batch segment filter keeps."""
    counts = (
        rows.filter(valid_segment(F.col("segment")))
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_counts(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"segment_counts_{os.path.basename(out_dir.rstrip('/'))}")
        .start()
    )


def read_segment_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts table as of the latest batch."""
    versions = read_committed(spark, os.path.join(out_dir, COUNTS))
    latest = versions.agg(F.max("batch_id").alias("b")).select(F.struct("b").alias("_r")).scalar()
    return versions.filter(F.col("batch_id") == latest.getField("b")).select(
        "segment", "customer_count"
    )


def snapshot_stream(
    spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Customer-file rows read as a stream from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)
