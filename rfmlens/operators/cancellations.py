"""Cancelled units matched to the purchases they reverse.

A cancellation reverses the customer's latest purchase of the product first, and an older one
only when that is used up. Each customer's lines of a product are read once, in order of time, so a
task remembers no more than the purchases that are still open.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens import constants as K
from rfmlens.operators.derive import distinct_lines, is_purchase

_MATCH = "customer_id long, stock_code string, cancel_invoice string, purchase_invoice string, units long"


def unit_changes(lines: DataFrame) -> DataFrame:
    """(customer_id, stock_code, invoice_ts, invoice_no, units): units bought, or cancelled as a negative number.

    Guests, service codes, and lines whose sign does not suit their invoice are left out.
    """
    quantity = F.col("quantity").cast("long")
    suits = F.when(is_purchase(F.col("invoice_no")), quantity > 0).otherwise(quantity < 0)
    goods = F.col("customer_id").isNotNull() & ~F.col("stock_code").isin(list(K.SERVICE_CODES))
    once = distinct_lines(lines.filter(goods & suits))
    return once.groupBy("customer_id", "stock_code", "invoice_ts", "invoice_no").agg(F.sum(quantity).alias("units"))


def _reverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of ordered unit changes; a group may go on in the next batch."""
    group, bought = None, []
    for batch in batches:
        found = []
        for customer, product, invoice, units in zip(*(column.to_pylist() for column in batch.columns)):
            if (customer, product) != group:
                group, bought = (customer, product), []
            if units > 0:
                bought.append((invoice, units))
            while units < 0:
                purchase, held = bought.pop() if bought else (None, -units)
                taken = min(held, -units)
                found.append((customer, product, invoice, purchase, taken))
                units += taken
                if held > taken:
                    bought.append((purchase, held - taken))
        columns = list(zip(*found)) or [()] * 5
        types = pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()
        names = ["customer_id", "stock_code", "cancel_invoice", "purchase_invoice", "units"]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Units per customer, product, cancellation and reversed purchase.

    ``purchase_invoice`` is NULL for cancelled units that find no purchase left to reverse.
    Lines of one moment are taken in order of their invoice numbers.
    """
    product = ["customer_id", "stock_code"]
    changes = unit_changes(lines).repartition(*product).sortWithinPartitions(*product, "invoice_ts", "invoice_no")
    least = F.min("units").over(Window.partitionBy(*product))
    cancelled = changes.withColumn("least", least).filter("least < 0")
    ordered = cancelled.sortWithinPartitions(*product, "invoice_ts", "invoice_no")
    found = ordered.select(*product, "invoice_no", "units").mapInArrow(_reverse, _MATCH)
    return found.groupBy(*product, "cancel_invoice", "purchase_invoice").agg(F.sum("units").alias("units"))
