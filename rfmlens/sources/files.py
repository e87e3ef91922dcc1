"""CSV and Parquet sources and sinks for customer tables.

CSV is written RFC-4180 style: a header line, fields quoted when needed, quotes doubled,
white space kept, and NULL written as an empty unquoted field while an empty text is
written as ``""``. Spark's reader would turn both back into NULL, so quoted empty fields
are read as a marker that no real text contains and mapped back to empty text, and a
round trip gives back the same values and NULLs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rfmlens import constants as K

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Writes ``df`` as a folder of CSV parts with one header line each; returns ``path``."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)
    return path


# Stands for a quoted empty field while reading; NUL characters never occur in real text.
_EMPTY_MARK = "\u0000empty\u0000"


def _has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some field may hold a line break: its first line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a CSV folder written by :func:`write_csv` with the given schema.

    A file without line breaks inside fields is read by many tasks, which takes one more pass over
    its lines; any other file can only be read from its start, by one task.
    """
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", _has_quoted_breaks(spark, path))
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    restored = {
        field.name: F.when(F.col(field.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(field.name))
        for field in schema.fields
        if isinstance(field.dataType, StringType)
    }
    return raw.withColumns(restored) if restored else raw


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as CSV and returns the rows read back from what was written."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as a Parquet table and returns the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a customer-file CSV export with a header, binding columns by header name.

    The export's headers (``CustomerID``, ``Recency``, ...) are renamed to ours, every
    measure stays text for the cleaning step to type, and extra columns pass through.
    The unnamed index column is read as ``_c0``.
    """
    header = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").csv(path).columns
    schema = StructType([StructField(name, StringType()) for name in header])
    raw = read_csv(spark, path, schema)
    renamed = raw.withColumnsRenamed(
        {src: dst for src, dst in K.CSV_HEADER_NAMES.items() if src in header}
    )
    if "" in renamed.columns:
        renamed = renamed.withColumnRenamed("", K.INDEX_COLUMN)
    missing = [c for c in K.SNAPSHOT_COLUMNS if c not in renamed.columns]
    if missing:
        raise ValueError(f"customer file lacks required columns: {missing}")
    typed = renamed.withColumn("customer_id", F.col("customer_id").try_cast("long"))
    if K.INDEX_COLUMN in typed.columns:
        typed = typed.withColumn(K.INDEX_COLUMN, F.col(K.INDEX_COLUMN).try_cast("long"))
    return typed
