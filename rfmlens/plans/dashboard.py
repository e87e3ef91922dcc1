"""The dashboard: its load job, default view, charts, headline figures and exports.

The load job cleans the customer file under the dashboard's rules, labels every kept row
and flags it with thresholds fixed over all kept rows. Views are facet filters over that
labelled table, so flags never change with the selection.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens import constants as K
from rfmlens.operators import anomaly, classify, clean, dashboard, reports
from rfmlens.operators.dashboard import DASHBOARD_COLUMNS
from rfmlens.sources.files import export_csv
from rfmlens.sources.tables import fresh_output_dir, read_table, shared_dir

# The sidebar selection used by the filter, coverage and search examples.
EXAMPLE_SEGMENTS = ("Loyal Customers", "At Risk")
EXAMPLE_COUNTRIES = ("Ardenia", "Borvale", "Cestrany", "Dunmoor", "Eskaria")
EXAMPLE_TIERS = ("High Value", "Premium")
EXAMPLE_SEARCH = "1.5"


def label_dashboard(rows: DataFrame) -> DataFrame:
    """Dashboard rows with bounded band and tier, loyalty stage and anomaly flag."""
    labelled = (
        rows.transform(classify.with_activity_window_bounded)
        .transform(classify.with_value_tier_bounded)
        .transform(classify.with_loyalty_pattern)
    )
    return anomaly.with_anomaly_flag(labelled, anomaly.anomaly_thresholds(rows)).select(
        *DASHBOARD_COLUMNS
    )


def load_dashboard(raw: DataFrame) -> DataFrame:
    """The dashboard's labelled table from a raw customer file."""
    return label_dashboard(clean.coerce_measures(raw))


def keep_for_views(labelled: DataFrame) -> DataFrame:
    """The labelled table checkpointed to the cluster's shared folder for later views.

    Every later view, chart and export reads the stored table instead of re-running the
    cleaning and the threshold pass, and lost executors do not force a recompute.
    """
    shared_dir(labelled.sparkSession)
    return labelled.checkpoint(eager=True)


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rfm_snapshot")


def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled dashboard table (lazy)."""
    return load_dashboard(_snapshot(spark, data_dir))


def default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default selection: every segment and country, all four tiers."""
    return dashboard.default_view(dashboard_table(spark, data_dir))


def dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's load job: the labelled table, kept for later views."""
    return keep_for_views(dashboard_table(spark, data_dir))


def view_reports(view: DataFrame) -> dict[str, DataFrame]:
    """Every figure, chart table and list of the dashboard for one selection, by name.

    ``view`` is any selection from the labelled table. Each report reads it anew, so pass one
    taken from the stored table (:func:`keep_for_views`).
    """
    return {
        "kpi_summary": dashboard.kpi_summary(view),
        "loyalty_rates": dashboard.loyalty_rates(view),
        "preview_customers": dashboard.preview_customers(view),
        "activity_distribution_ordered": dashboard.activity_distribution_ordered(view),
        "top_countries": dashboard.top_countries(view),
        "monetary_histogram": dashboard.monetary_histogram(view),
        "frequency_histogram": dashboard.frequency_histogram(view),
        "loyalty_funnel": dashboard.loyalty_funnel(view),
        "value_tier_share": dashboard.value_tier_share(view),
        "segment_avg_spend": dashboard.segment_avg_spend(view),
        "describe_measures": dashboard.describe_measures(view),
        "segment_distribution": reports.segment_distribution(view),
        "anomaly_summary": reports.anomaly_summary(view),
        "anomaly_report": anomaly.anomaly_report(view, K.DASHBOARD_ANOMALIES),
    }


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reports of the default view in one table, one row per cell, from one load of the file."""
    view = dashboard.default_view(dashboard_load(spark, data_dir))
    return reports.report_cells(view_reports(view))


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's cleaned rows."""
    return clean.coerce_measures(_snapshot(spark, data_dir))


def activity_window_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dashboard customer's bounded recency band."""
    rows = clean.coerce_measures(_snapshot(spark, data_dir))
    return classify.with_activity_window_bounded(rows).select(
        "customer_id", "recency", "activity_window"
    )


def value_tier_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dashboard customer's bounded spend tier."""
    rows = clean.coerce_measures(_snapshot(spark, data_dir))
    return classify.with_value_tier_bounded(rows).select("customer_id", "monetary", "value_tier")


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dashboard customer's flag and card severity."""
    return classify.with_severity(dashboard_table(spark, data_dir)).select(
        "customer_id", "anomaly_flag", "severity"
    )


def filter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example sidebar selection over the labelled table."""
    return dashboard.filter_customers(
        dashboard_table(spark, data_dir), EXAMPLE_SEGMENTS, EXAMPLE_COUNTRIES, EXAMPLE_TIERS
    )


def search_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default view searched for the example ID pattern."""
    return dashboard.search_customers(default_view(spark, data_dir), EXAMPLE_SEARCH)


def selection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the example selection plus search shows, against all cleaned rows."""
    return dashboard.selection_coverage(
        dashboard_table(spark, data_dir),
        EXAMPLE_SEGMENTS,
        EXAMPLE_COUNTRIES,
        EXAMPLE_TIERS,
        EXAMPLE_SEARCH,
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline figures of the default view."""
    return dashboard.kpi_summary(default_view(spark, data_dir))


def kpi_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for every single-country selection."""
    return dashboard.kpi_by_country(default_view(spark, data_dir))


def loyalty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyal and Growing shares of the default view."""
    return dashboard.loyalty_rates(default_view(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles over the default view."""
    return dashboard.describe_measures(default_view(spark, data_dir))


def describe_measures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles over the default view."""
    return dashboard.describe_measures_approx(default_view(spark, data_dir))


def activity_distribution_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per recency band in band order, zeros kept."""
    return dashboard.activity_distribution_ordered(default_view(spark, data_dir))


def value_tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per value tier, zeros kept."""
    return dashboard.value_tier_share(default_view(spark, data_dir))


def loyalty_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loyalty funnel of the default view."""
    return dashboard.loyalty_funnel(default_view(spark, data_dir))


def segment_avg_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spend per segment in the default view."""
    return dashboard.segment_avg_spend(default_view(spark, data_dir))


def tier_by_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean spend per (value tier, loyalty stage)."""
    return dashboard.tier_by_loyalty(default_view(spark, data_dir))


def monetary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of spend below 5000 in the default view."""
    return dashboard.monetary_histogram(default_view(spark, data_dir))


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of frequency below 500 in the default view."""
    return dashboard.frequency_histogram(default_view(spark, data_dir))


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the segment, country and tier filters."""
    return dashboard.facet_options(dashboard_table(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with most default-view customers."""
    return dashboard.top_countries(default_view(spark, data_dir))


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten default-view customers by ID."""
    return dashboard.preview_customers(default_view(spark, data_dir))


def sample_customers_bubble(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of default-view customers for the recency-spend chart."""
    size, seed = K.BUBBLE_SAMPLE
    return dashboard.sample_customers(
        default_view(spark, data_dir),
        size,
        seed,
        ["customer_id", "recency", "frequency", "monetary", "segment", "country"],
    )


def sample_customers_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of default-view customers for the recency-frequency chart."""
    size, seed = K.ANOMALY_SAMPLE
    return dashboard.sample_customers(
        default_view(spark, data_dir),
        size,
        seed,
        ["customer_id", "recency", "frequency", "monetary", "anomaly_flag"],
    )


def export_flagged_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every flagged default-view customer as CSV to ``out_dir``, ordered by flag; reads it back."""
    flagged = anomaly.flagged_customers(default_view(spark, data_dir)).orderBy(
        F.col("anomaly_flag"), F.col("customer_id")
    )
    return export_csv(flagged, out_dir or fresh_output_dir(spark, "export_flagged_customers"))


def export_filtered_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the searched default view as CSV to ``out_dir`` and reads it back."""
    searched = dashboard.search_customers(default_view(spark, data_dir), EXAMPLE_SEARCH)
    return export_csv(searched, out_dir or fresh_output_dir(spark, "export_filtered_customers"))
