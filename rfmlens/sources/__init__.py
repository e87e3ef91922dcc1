"""Readers and writers: Parquet tables, the customer CSV export, CSV and table sinks."""
