"""Small invoice logs built in the tests; all lines are made up."""

import datetime as dt

LINES = (
    "invoice_no string, stock_code string, description string, quantity int, unit_price double,"
    " invoice_ts timestamp_ntz, customer_id long, country string, loaded_at timestamp_ntz"
)


def line(invoice, customer, day, code="10001", quantity=1, price=2.0):
    """One line; ``day`` is a date."""
    at = dt.datetime.combine(day, dt.time(12))
    return (invoice, code, "mug", quantity, price, at, customer, "Ardenia", at)


def log(spark, lines):
    return spark.createDataFrame(lines, LINES).repartition(3)
