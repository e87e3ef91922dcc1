"""Comparison helpers for the tests."""

import math
from decimal import Decimal

import duckdb


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (an order-insensitive multiset)."""
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_sort_key)


def duckdb_over(data_dir: str, tables=("rfm_snapshot", "order_lines", "saved_views", "orders", "customer", "nation")):
    """A DuckDB connection with the Parquet tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def rows_of(spark, schema: str, rows):
    return spark.createDataFrame(rows, schema)
