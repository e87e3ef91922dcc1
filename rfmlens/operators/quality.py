"""Data-quality checks on the raw invoice log, and an approximate customer count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.parse import trimmed
from rfmlens.operators.derive import LINE_COLUMNS

# Line checks in report order; each is independent of the others.
LINE_CHECKS = (
    "guest_line",
    "price_missing",
    "price_zero",
    "price_negative",
    "cancellation",
    "duplicate_copy",
    "late_arrival",
    "description_missing",
)


def _row_checks() -> list[tuple[str, F.Column]]:
    price = F.col("unit_price")
    late = F.col("loaded_at") > F.col("invoice_ts") + F.expr("INTERVAL 24 HOURS")
    description = F.col("description")
    return [
        ("guest_line", F.col("customer_id").isNull()),
        ("price_missing", price.isNull()),
        ("price_zero", price == 0),
        ("price_negative", price < 0),
        ("cancellation", F.col("invoice_no").startswith("C")),
        ("late_arrival", late),
        ("description_missing", description.isNull() | (trimmed(description) == "")),
    ]


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Failing lines with their reason and ``lines``, how many lines the row stands for.

    Exact copies of a line make one ``duplicate_copy`` row with the number of copies after the
    first. They are found by ``description_digest`` (SHA-256), so long texts are not shuffled;
    such a row has the digest but no description. Lines are dealt by invoice before they are
    compared: hardly any line has a copy, so counting before the shuffle would only fill memory
    and spill, and an invoice's lines side by side compress well.
    """
    lines = lines.select(*LINE_COLUMNS, F.sha2("description", 256).alias("description_digest"))
    compared = [c for c in lines.columns if c not in ("description", "description_digest")]
    checks = _row_checks()
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    per_row = lines.select(
        *lines.columns,
        F.lit(1).cast("long").alias("lines"),
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
    )
    copies = (
        lines.select(*compared, F.unhex("description_digest").alias("_digest"))
        .repartition("customer_id", "invoice_no")
        .groupBy(*compared, "_digest")
        .agg((F.count(F.lit(1)) - 1).alias("lines"))
        .filter(F.col("lines") > 0)
        .select(
            *compared,
            F.lower(F.hex("_digest")).alias("description_digest"),
            "lines",
            F.lit("duplicate_copy").alias("reason"),
        )
    )
    return per_row.unionByName(copies, allowMissingColumns=True)


def line_check_counts(quarantined: DataFrame) -> DataFrame:
    """Lines per check, all eight checks listed, 0 where none fails."""
    counts = quarantined.groupBy("reason").agg(F.sum("lines").alias("lines"))
    names = quarantined.sparkSession.createDataFrame(
        [(i, name) for i, name in enumerate(LINE_CHECKS)], "position int, reason string"
    )
    return (
        names.join(counts, "reason", "left")
        .select("reason", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "position")
        .orderBy("position")
        .drop("position")
    )


def order_lines_quality(lines: DataFrame) -> DataFrame:
    """Lines failing each of the eight checks, computed from the quarantined lines."""
    return line_check_counts(quarantine_lines(lines))


def approx_distinct_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ estimates of distinct customers per country.

    The sketch has a fixed size per country, so memory does not grow with the log.
    """
    return (
        lines.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        )
        .orderBy("country")
    )
