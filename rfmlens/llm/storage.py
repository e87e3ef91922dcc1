"""Cutting lineage: write an intermediate table to the shared folder and read it back."""

from pyspark.sql import DataFrame

from rfmlens.sources.tables import fresh_output_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once as Parquet in the cluster's shared folder, and read from there.

    Later passes read the small stored columns instead of repeating the work behind them,
    and a lost executor costs one task rather than a recomputation. Zstandard packs texts and
    token ids into about two thirds of what Parquet's default takes.
    """
    path = fresh_output_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
