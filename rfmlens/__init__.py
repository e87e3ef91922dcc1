"""rfmlens: customer analytics on recency, frequency and monetary (RFM) measures, on Spark.

The package loads and cleans customer files, labels customers with activity bands, value
tiers and loyalty stages, flags anomalies, derives customer measures from raw invoice
lines, and produces the batch report's and the dashboard's tables as lazy DataFrames.
"""

__version__ = "0.1.0"
