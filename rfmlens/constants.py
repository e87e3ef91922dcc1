"""Labels, band edges and token lists shared by the batch report and the dashboard.

Every label here is an output value and is matched character for character.
"""

# Recency bands, lowest first, with the upper edge (days) that closes each band.
ACTIVITY_WINDOWS = (
    "Very Recent (0-30d)",
    "Recent (31-90d)",
    "Moderate (91-180d)",
    "Inactive (181-270d)",
    "Dormant (270d+)",
)
# Batch report: open at both ends; the last label takes everything above 270 and NULL.
BATCH_ACTIVITY_EDGES = (30, 90, 180, 270)
# Dashboard: left-open, right-closed intervals (0, 30], ..., (270, 999]; outside is NULL.
DASHBOARD_ACTIVITY_EDGES = (0, 30, 90, 180, 270, 999)

# Spend tiers, lowest first.
VALUE_TIERS = ("Low Value", "Mid Value", "High Value", "Premium")
# Batch report: lower edge inclusive, NULL and negative spend are Low Value.
BATCH_TIER_EDGES = (200, 1000, 5000)
# Dashboard: (-1, 200], (200, 1000], (1000, 5000], (5000, 999999]; outside is NULL.
DASHBOARD_TIER_EDGES = (-1, 200, 1000, 5000, 999999)

# The ten segment labels of the customer file.
SEGMENTS = (
    "Champion",
    "Loyal Customers",
    "Recent High Spender",
    "Potential Loyalist",
    "New Customers",
    "Promising",
    "Need Attention",
    "At Risk",
    "About To Sleep",
    "Lost Lowest",
)

# Loyalty stages in funnel order, and the segments that map to each; anything else is Lost.
LOYALTY_STAGES = ("Loyal", "Growing", "At Risk", "Lost")
LOYALTY_MAPPING = {
    "Loyal": ("Loyal Customers",),
    "Growing": ("Potential Loyalist", "New Customers", "Promising"),
    "At Risk": ("At Risk", "About To Sleep", "Need Attention"),
}
LOYALTY_FALLBACK = "Lost"

# Segment groups behind the headline counts (the at-risk count leaves out Need Attention).
LOYAL_SEGMENT = "Loyal Customers"
AT_RISK_SEGMENTS = ("At Risk", "About To Sleep")

# Anomaly flags in rule order, then the no-anomaly flag.
FLAG_CHURNED = "HIGH RISK - Churned"
FLAG_SUSPICIOUS = "SUSPICIOUS - High Freq Low Spend"
FLAG_GOING_INACTIVE = "ALERT - High Value Going Inactive"
FLAG_ZERO_SPEND = "ALERT - Zero Spend"
FLAG_NORMAL = "NORMAL"
ANOMALY_FLAGS = (FLAG_CHURNED, FLAG_SUSPICIOUS, FLAG_GOING_INACTIVE, FLAG_ZERO_SPEND, FLAG_NORMAL)

# Rule limits: churned is recency > 300 with frequency <= 2; going inactive is
# recency > 180 with spend > 5000; thresholds are mean + 2 sd and mean - 1 sd.
CHURN_RECENCY = 300
CHURN_MAX_FREQUENCY = 2
INACTIVE_RECENCY = 180
INACTIVE_MIN_SPEND = 5000
FREQ_SIGMAS = 2
SPEND_SIGMAS = 1

# The batch report drops a segment that is NULL or exactly this text.
BATCH_NULL_TOKENS = ("NULL",)
# Texts that pandas' CSV reader turns into missing values by default; the dashboard
# drops rows whose segment is one of them and treats such a country as missing.
PANDAS_NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Column names of the customer file after binding, in file order.
SNAPSHOT_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "rank_r",
    "rank_f",
    "rank_m",
    "group_rfm",
    "country",
    "segment",
)
INDEX_COLUMN = "_c0"
# Codes on invoice lines for postage, adjustments and fees, which are no products.
SERVICE_CODES = ("SHIP", "ADJ", "FEE")
# Header names of the customer-file CSV export, mapped to ours.
CSV_HEADER_NAMES = {
    "CustomerID": "customer_id",
    "Recency": "recency",
    "Frequency": "frequency",
    "Monetary": "monetary",
    "rankR": "rank_r",
    "rankF": "rank_f",
    "rankM": "rank_m",
    "groupRFM": "group_rfm",
    "Country": "country",
    "Customer_Segment": "segment",
}

# Dashboard sizes: histogram bins and caps, sample sizes and seeds.
HISTOGRAM_BINS = 40
MONETARY_HISTOGRAM_CAP = 5000
FREQUENCY_HISTOGRAM_CAP = 500
DASHBOARD_ANOMALIES = 30
BUBBLE_SAMPLE = (500, 42)
ANOMALY_SAMPLE = (600, 1)
