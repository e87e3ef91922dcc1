"""Keeping per-customer RFM measures current while invoice lines stream in.

Lines arrive in ``loaded_at`` order; an invoice's lines can be late relative to its
``invoice_ts`` and single lines can arrive twice as exact copies.

* Each micro-batch first appends its lines, with a digest for the description, to a line log.
  Exact copies share every column, ``loaded_at`` included, so a batch's lines are compared only
  with logged lines of the days on which the batch was loaded. There is no watermark: a line counts
  however late it is, and the lines seen so far lie on disk, not in the executors' memory.
* It then appends its per-invoice partial totals to an invoice log as a new,
  committed version (see :mod:`rfmlens.streaming.versioned`). Readers take one committed
  attempt per batch, so a restart after a failure neither loses nor double counts lines.
* Only customers touched by the batch are recomputed, from their entries in the log, and
  their new rows are appended to the output log under the same batch id (an upsert by
  version). The current table keeps each customer's row from its latest batch.
* Every ``merge_every`` batches the log so far is summed into one merged version, and later
  batches read that version and the batches after it, not the whole run of small ones.
* The log is also partitioned by a hash bucket of the customer, and the recompute joins it
  to the touched customers on that bucket, so dynamic partition pruning reads only the
  buckets the batch touched rather than the whole history.

Invoice-level partials spread a hot customer over its many invoices, and per-customer
aggregation is map-side combined, so no task gathers one customer's lines.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rfmlens.operators.derive import (
    DEFAULT_AS_OF,
    LINE_COLUMNS,
    customers_from_invoices,
    invoice_partials,
)
from rfmlens.streaming.versioned import last_committed, read_committed, write_batch

LINE_LOG = "lines"
INVOICE_LOG = "invoice_log"
CUSTOMER_LOG = "customers"
MERGED_LOG = "merged_invoices"
LOG_BUCKETS = 32
#: After so many batches the invoice log is summed up into one merged version.
MERGE_EVERY = 16


def _bucket() -> Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(LOG_BUCKETS)).cast("int")


def _summed(log: DataFrame, *keys: str) -> DataFrame:
    """Logged partials with one row per invoice and country, whichever batches brought them."""
    return log.groupBy(*keys, "customer_id", "invoice_no", "country").agg(
        F.max("invoice_ts").alias("invoice_ts"),
        F.sum("amount").cast(log.schema["amount"].dataType).alias("amount"),
    )


def customers_from_invoice_log(log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer measures from logged partials; an invoice may have partials in many batches."""
    return customers_from_invoices(_summed(log), as_of)


def first_deliveries(lines: DataFrame, batch_id: int) -> DataFrame:
    """Lines of batch ``batch_id`` that no earlier batch in ``lines`` brought, copies counted once."""
    day = F.col("loaded_on")
    first, last = lines.filter(F.col("batch_id") == batch_id).agg(F.min(day), F.max(day)).first()
    near = lines.filter(day.isNull() | day.between(F.lit(first), F.lit(last)))
    # Dealt by invoice, so the invoice totals that follow need no further shuffle.
    seen = near.repartition("customer_id", "invoice_no").groupBy(*LINE_COLUMNS)
    return seen.agg(F.min("batch_id").alias("batch_id")).filter(F.col("batch_id") == batch_id)


def read_invoice_log(spark: SparkSession, out_dir: str, schema: StructType, batch_id: int) -> DataFrame:
    """Partials of all batches up to ``batch_id``: the last merged version before it, and what followed."""
    merged_dir = os.path.join(out_dir, MERGED_LOG)
    merged = last_committed(spark, merged_dir, batch_id)
    recent = read_committed(spark, os.path.join(out_dir, INVOICE_LOG), schema, merged + 1, batch_id)
    if merged < 0:
        return recent
    return recent.unionByName(read_committed(spark, merged_dir, schema, merged, merged))


def _merge_batch(out_dir: str, merge_every: int = MERGE_EVERY):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.filter(F.col("customer_id").isNotNull()).select(*LINE_COLUMNS)
        known = known.withColumn("description", F.unhex(F.sha2("description", 256)))
        # Parquet skips whole files by their dates, which it cannot do by times without a zone.
        known = known.withColumn("loaded_on", F.to_date("loaded_at"))
        line_dir = os.path.join(out_dir, LINE_LOG)
        write_batch(known, line_dir, batch_id)
        lines = first_deliveries(read_committed(spark, line_dir, known.schema, 0, batch_id), batch_id)
        # Few files per bucket and batch; a bucket that outgrows one task is split.
        partials = invoice_partials(lines).withColumn("bucket", _bucket()).hint("rebalance", "bucket")
        log_dir = os.path.join(out_dir, INVOICE_LOG)
        write_batch(partials, log_dir, batch_id, ["bucket"])
        log = read_invoice_log(spark, out_dir, partials.schema, batch_id)
        changed = (
            log.filter(F.col("batch_id") == batch_id).select("bucket", "customer_id").distinct()
        )
        touched = log.join(changed, ["bucket", "customer_id"], "left_semi")
        rows = customers_from_invoice_log(touched)
        write_batch(rows, os.path.join(out_dir, CUSTOMER_LOG), batch_id)
        if (batch_id + 1) % merge_every == 0:
            whole = _summed(log, "bucket").hint("rebalance", "bucket")
            write_batch(whole, os.path.join(out_dir, MERGED_LOG), batch_id, ["bucket"])

    return merge


def start_rfm_measures_stream(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Starts the stream that keeps customer measures under ``out_dir`` current.

    ``lines`` is a streaming DataFrame of invoice lines, in any order. Restarting with the same ``checkpoint_dir``
    resumes where the stream stopped.
    """
    writer = (
        lines.writeStream.foreachBatch(_merge_batch(out_dir, merge_every))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"rfm_measures_{os.path.basename(out_dir.rstrip('/'))}")
    )
    return writer.start()


def read_rfm_measures(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current customer table: each customer's row from its latest batch."""
    versions = read_committed(spark, os.path.join(out_dir, CUSTOMER_LOG))
    latest = versions.groupBy("customer_id").agg(
        F.max_by(
            F.struct("recency", "frequency", "monetary", "country"), F.col("batch_id")
        ).alias("row")
    )
    return latest.select("customer_id", "row.recency", "row.frequency", "row.monetary", "row.country")


def line_stream(
    spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Invoice lines read as a stream from Parquet files arriving in ``source_dir``.

    By default each micro-batch takes every file that has arrived.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)
