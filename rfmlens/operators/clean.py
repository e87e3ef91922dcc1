"""Cleaning the customer file: index removal, segment filters and lenient typing.

Two conventions exist. The batch report keeps every row whose segment is present and not
the text ``NULL`` and types measures leniently, leaving NULL where text does not parse.
The dashboard also drops rows whose segment is one of pandas' missing-value texts or whose
measures do not parse, and keeps fractional measures as DOUBLE.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens import constants as K
from rfmlens.functions.parse import parse_double, parse_int, trimmed
from rfmlens.operators.topk import top_k

MEASURES = ("recency", "frequency", "monetary")
RANKS = ("rank_r", "rank_f", "rank_m")


def drop_index_column(df: DataFrame, name: str = K.INDEX_COLUMN) -> DataFrame:
    """The customer file without the export's unnamed row index, removed by name only."""
    return df.drop(name)


def valid_segment(segment: Column, null_tokens: Sequence[str] = K.BATCH_NULL_TOKENS) -> Column:
    """True when the segment is present and not one of ``null_tokens`` (exact, untrimmed)."""
    return segment.isNotNull() & ~segment.isin(list(null_tokens))


def drop_invalid_segments(
    df: DataFrame, null_tokens: Sequence[str] = K.BATCH_NULL_TOKENS
) -> DataFrame:
    """Rows whose segment is present and not a missing-value token; no other change."""
    return drop_index_column(df).filter(valid_segment(F.col("segment"), null_tokens))


def cast_measures(df: DataFrame) -> DataFrame:
    """Batch typing: measures and ranks to numbers, unparseable text to NULL, all rows kept.

    Recency, frequency and the ranks become INT (truncated toward zero); monetary becomes
    DOUBLE. Identifiers and labels pass through unchanged.
    """
    typed = {name: parse_int(F.col(name)) for name in ("recency", "frequency", *RANKS)}
    typed["monetary"] = parse_double(F.col("monetary"))
    return drop_index_column(df).select(
        F.col("customer_id").cast("long").alias("customer_id"),
        *[typed[name].alias(name) for name in ("recency", "frequency", "monetary", *RANKS)],
        F.col("group_rfm").cast("string").alias("group_rfm"),
        "country",
        "segment",
    )


def batch_rows(snapshot: DataFrame) -> DataFrame:
    """The rows every batch report reads: typed leniently, segment filter applied."""
    return cast_measures(snapshot).filter(valid_segment(F.col("segment")))


def coerce_measures(df: DataFrame, na_tokens: Sequence[str] = K.PANDAS_NA_TOKENS) -> DataFrame:
    """Dashboard cleaning: keep rows with a segment and three parseable measures.

    Measures are DOUBLE with fractions kept. A country written as a missing-value token
    becomes NULL; ranks and the index are dropped.
    """
    parsed = {name: parse_double(F.col(name)) for name in MEASURES}
    keep = valid_segment(F.col("segment"), na_tokens)
    for name in MEASURES:
        keep = keep & parsed[name].isNotNull()
    country = F.when(~F.col("country").isin(list(na_tokens)), F.col("country"))
    return (
        drop_index_column(df)
        .select(
            F.col("customer_id").cast("long").alias("customer_id"),
            *[parsed[name].alias(name) for name in MEASURES],
            F.col("group_rfm").cast("string").alias("group_rfm"),
            country.alias("country"),
            "segment",
            keep.alias("_keep"),
        )
        .filter("_keep")
        .drop("_keep")
    )


def cleaning_audit(snapshot: DataFrame) -> DataFrame:
    """One row: rows before and after the batch segment filter and how many it removed."""
    return snapshot.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(valid_segment(F.col("segment"))).alias("rows_after"),
    ).select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
    )


def dataset_overview(df: DataFrame) -> DataFrame:
    """One row per column of the loaded file: position, name, SQL type and table sizes."""
    columns = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString().lower()).alias("data_type"),
            )
            for i, field in enumerate(df.schema.fields, start=1)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(columns),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
    )


def invalid_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """One row per (customer-file row, reason) for each cleaning rule the row trips.

    Reasons are checked independently: a missing segment, a segment outside the ten
    labels, each unparseable measure, and a missing or blank country. ``bad_value`` holds
    the offending column's raw text.
    """
    segment = F.col("segment")
    missing_segment = segment.isNull() | (segment == "NULL")
    checks = [
        ("segment_missing", missing_segment, segment),
        ("segment_unknown", ~missing_segment & ~segment.isin(list(K.SEGMENTS)), segment),
    ]
    for name in MEASURES:
        checks.append((f"{name}_unparsed", parse_double(F.col(name)).isNull(), F.col(name)))
    country = F.col("country")
    checks.append(("country_missing", country.isNull() | (trimmed(country) == ""), country))
    found = F.array(
        *[
            F.when(cond, F.struct(F.lit(reason).alias("reason"), value.alias("bad_value")))
            for reason, cond, value in checks
        ]
    )
    return snapshot.select(
        K.INDEX_COLUMN,
        "customer_id",
        F.explode(F.filter(found, lambda item: item.isNotNull())).alias("found"),
    ).select(K.INDEX_COLUMN, "customer_id", "found.reason", "found.bad_value")


def duplicate_customer_ids(snapshot: DataFrame) -> DataFrame:
    """Customers present in two or more rows, with row and distinct-row counts.

    Rows are first counted per distinct content (map-side combined), then per customer,
    so a customer with very many rows never gathers them in one task.
    """
    content = [c for c in snapshot.columns if c != K.INDEX_COLUMN]
    return (
        snapshot.groupBy(*content)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("customer_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .filter(F.col("row_count") >= 2)
        .select(
            "customer_id",
            "row_count",
            "distinct_rows",
            (F.col("distinct_rows") == 1).alias("exact_copies_only"),
        )
    )


def preview_raw_customers(snapshot: DataFrame, columns: Sequence[str] | None = None, k: int = 5) -> DataFrame:
    """The first ``k`` rows of the uncleaned customer file, in ``columns`` (all but the index).

    Rows are ordered by the export's index, then by the other columns, NULLs last.
    """
    order = [F.col(c).asc_nulls_last() for c in (K.INDEX_COLUMN, *drop_index_column(snapshot).columns)]
    shown = columns or drop_index_column(snapshot).columns
    return top_k(snapshot, order, k).select("position", *shown).orderBy("position")
