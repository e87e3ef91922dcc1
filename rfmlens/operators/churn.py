"""Which customers will stop buying, learned from how earlier customers went on.

Time before the asked date is cut into windows of ``WINDOW`` days. At the start of each window
that is over by then, every customer is described by its purchases so far, and labelled by whether
it bought in the window. A logistic regression learns from these rows and scores the customers at
the asked date, so nothing dated later can change a score.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 90
#: Windows before the asked date that are looked at; about two years.
WINDOWS = 8
FEATURES = ("x_recency", "x_frequency", "x_latest", "x_before", "x_spend", "x_age", "x_overdue")


def window_starts(as_of: dt.date) -> list[dt.date]:
    """The starts of the windows before ``as_of``, ``as_of`` itself, and the end of its window."""
    return [as_of + dt.timedelta(days=WINDOW * i) for i in range(-WINDOWS, 2)]


def purchase_habits(measures: DataFrame) -> DataFrame:
    """Features of each customer at each window start, and ``churned``: whether it then stopped.

    ``measures`` has rows of :func:`~rfmlens.operators.history.measures_at` for one series of
    window starts. ``churned`` is NULL at the last date.
    """
    customer = Window.partitionBy("customer_id").orderBy("as_of")
    frequency, recency = F.col("frequency"), F.col("recency")

    def purchases_before(windows: int):
        return F.coalesce(F.lag("frequency", windows).over(customer), F.lit(0))

    age = F.datediff("as_of", "first_purchase")
    return measures.select(
        "as_of",
        "customer_id",
        "frequency",
        (F.lead("last_purchase").over(customer) < F.col("as_of")).alias("churned"),
        F.log1p(recency).alias("x_recency"),
        F.log1p(frequency).alias("x_frequency"),
        F.log1p(frequency - purchases_before(1)).alias("x_latest"),
        F.log1p(purchases_before(1) - purchases_before(2)).alias("x_before"),
        F.log1p(F.greatest("monetary", F.lit(0.0))).alias("x_spend"),
        F.log1p(age).alias("x_age"),
        F.log1p(recency * frequency / (age + 1)).alias("x_overdue"),  # silence, in usual gaps between purchases
    )


def churn_scores(habits: DataFrame, as_of: dt.date) -> DataFrame:
    """(as_of, customer_id, frequency, churn_probability, churned) at one date.

    The model sees the windows that end by ``as_of``. Where these hold only one outcome, its share
    is every customer's probability, and one half if there are none.
    """
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(habits)
    known = vectors.filter(F.date_add("as_of", WINDOW) <= F.lit(as_of)).withColumn("_label", F.col("churned").cast("double"))
    asked = vectors.filter(F.col("as_of") == F.lit(as_of))
    shares = known.agg(F.avg("_label").alias("share")).first()["share"]
    if shares in (None, 0.0, 1.0):
        chance = F.lit(0.5 if shares is None else shares)
    else:
        model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=1e-3, maxIter=50).fit(known)
        asked = model.transform(asked)
        # Sums over tasks differ in their last digits from run to run.
        chance = F.round(vector_to_array("probability")[1], 6)
    return asked.select("as_of", "customer_id", "frequency", chance.alias("churn_probability"), "churned")


def churn_quality(scores: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per date whose window is over: churned share, mean probability, and area under the curve.

    ``auc_by_frequency`` is the area reached by ranking customers by their purchases, fewest first.
    Both areas are NULL unless some customers churned and some stayed.
    """
    rows = []
    for day in dates:
        known = scores.filter((F.col("as_of") == F.lit(day)) & F.col("churned").isNotNull()).select(
            F.col("churned").cast("double").alias("label"),
            "churn_probability",
            (-F.col("frequency")).cast("double").alias("by_frequency"),
        )
        total = known.agg(F.count("*"), F.avg("label"), F.avg("churn_probability")).first()
        areas = [None, None]
        if total[1] not in (None, 0.0, 1.0):
            areas = [
                BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="label", numBins=0).evaluate(known)
                for c in ("churn_probability", "by_frequency")
            ]
        rows.append((day, *total, *areas))
    schema = "as_of date, customers long, churned_share double, mean_probability double, auc double, auc_by_frequency double"
    return scores.sparkSession.createDataFrame(rows, schema)
