"""Products that are bought together, counted over all purchase invoices.

A pair can't be more common than either of its products, so products on too few invoices are
dropped before pairs are made. At most ``1 / min_support`` times the average number of products
on an invoice can be left, however large the log is: that many are broadcast, and no invoice
keeps more.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens import constants as K
from rfmlens.operators.anomaly import single_row
from rfmlens.operators.derive import is_purchase

#: A pair is listed when at least one basket in so many holds it.
BASKETS_PER_PAIR = 1000


def basket_items(lines: DataFrame) -> DataFrame:
    """(invoice_no, stock_code): the different products on each purchase invoice, guests' too."""
    sold = lines.filter(is_purchase(F.col("invoice_no")) & ~F.col("stock_code").isin(list(K.SERVICE_CODES)))
    return sold.select("invoice_no", "stock_code").distinct()


def products_bought_together(items: DataFrame, baskets_per_pair: int = BASKETS_PER_PAIR) -> DataFrame:
    """Support, confidence and lift of every ordered pair on enough of the baskets.

    ``items`` comes from :func:`basket_items`; it is read several times, so store it first.
    Both directions of a pair have the same support and lift to the last digit.
    """
    all_baskets = single_row(items.agg(F.count_distinct("invoice_no").alias("n")), "n").getField("n")
    counts = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets"))
    common = counts.filter(F.col("baskets") * baskets_per_pair >= all_baskets)
    common = common.withColumn("number", F.row_number().over(Window.orderBy("stock_code")))
    bought = items.join(F.broadcast(common.select("stock_code", "number")), "stock_code")
    baskets = bought.groupBy("invoice_no").agg(F.sort_array(F.collect_list("number")).alias("_all"))
    # One row per product, then one per later product: a large basket is never held as pairs.
    firsts = baskets.select("_all", F.posexplode("_all").alias("_at", "one"))
    pairs = firsts.select("one", F.explode(F.slice("_all", F.col("_at") + 2, F.size("_all"))).alias("other"))
    together = pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("together"))
    together = together.filter(F.col("together") * baskets_per_pair >= all_baskets)

    def product(side: str) -> DataFrame:
        return F.broadcast(common.select(F.col("number").alias(side), F.struct("stock_code", "baskets").alias(f"_{side}")))

    named = together.join(product("one"), "one").join(product("other"), "other")
    ways = F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("_one", "_other"), ("_other", "_one"))))
    n, both = all_baskets.cast("double"), F.col("together")
    return (
        named.select("together", F.inline(ways))
        .select(
            F.col("a.stock_code").alias("antecedent"),
            F.col("b.stock_code").alias("consequent"),
            both.alias("baskets"),
            (both / n).alias("support"),
            (both / F.col("a.baskets")).alias("confidence"),
            (both * n / (F.col("a.baskets").cast("double") * F.col("b.baskets"))).alias("lift"),
        )
        .orderBy(F.col("lift").desc(), "antecedent", "consequent")
    )
