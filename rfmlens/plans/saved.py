"""Jobs over the saved dashboard selections."""

from pyspark.sql import DataFrame, SparkSession

from rfmlens.operators import dashboard, views
from rfmlens.plans.dashboard import dashboard_table
from rfmlens.sources.tables import read_table


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of every saved view's facet selection."""
    labelled = dashboard_table(spark, data_dir)
    return views.saved_view_kpis(
        dashboard.default_view(labelled), read_table(spark, data_dir, "saved_views")
    )


def saved_view_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each saved view's facets keep and its ID search shows, against all rows."""
    return views.saved_view_coverage(
        dashboard_table(spark, data_dir), read_table(spark, data_dir, "saved_views")
    )
