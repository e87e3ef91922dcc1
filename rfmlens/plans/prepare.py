"""One call from a raw customer file to the labelled table, under either convention."""

from pyspark.sql import DataFrame

from rfmlens.operators import clean
from rfmlens.plans.batch import BATCH_COLUMNS, label_batch
from rfmlens.plans.dashboard import load_dashboard

CONVENTIONS = ("batch", "dashboard")


def prepare(raw: DataFrame, convention: str = "batch") -> DataFrame:
    """Cleans, types, labels and flags a raw customer file.

    ``batch`` keeps rows with unparseable measures (as NULL) and uses open-ended bands and
    lower-inclusive tiers; ``dashboard`` drops such rows and uses closed-right intervals.
    Both return the same label columns, so every report accepts either.
    """
    if convention == "batch":
        return label_batch(clean.batch_rows(raw)).select(*BATCH_COLUMNS)
    if convention == "dashboard":
        return load_dashboard(raw)
    raise ValueError(f"convention must be one of {CONVENTIONS}, not {convention!r}")
