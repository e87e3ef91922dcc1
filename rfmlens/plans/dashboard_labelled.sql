-- Dashboard rows labelled with closed-right bands and tiers, stage and flag.
dashboard_thresholds AS (
    SELECT
        avg(frequency) + 2 * stddev_samp(frequency) AS freq_threshold,
        avg(monetary) - stddev_samp(monetary) AS low_spend_threshold
    FROM dashboard_rows
),
dashboard_labelled AS (
    SELECT
        d.customer_id, d.recency, d.frequency, d.monetary, d.country, d.segment,
        CASE WHEN recency > 0 AND recency <= 30 THEN 'Very Recent (0-30d)'
             WHEN recency > 30 AND recency <= 90 THEN 'Recent (31-90d)'
             WHEN recency > 90 AND recency <= 180 THEN 'Moderate (91-180d)'
             WHEN recency > 180 AND recency <= 270 THEN 'Inactive (181-270d)'
             WHEN recency > 270 AND recency <= 999 THEN 'Dormant (270d+)' END AS activity_window,
        CASE WHEN monetary > -1 AND monetary <= 200 THEN 'Low Value'
             WHEN monetary > 200 AND monetary <= 1000 THEN 'Mid Value'
             WHEN monetary > 1000 AND monetary <= 5000 THEN 'High Value'
             WHEN monetary > 5000 AND monetary <= 999999 THEN 'Premium' END AS value_tier,
        CASE WHEN segment = 'Loyal Customers' THEN 'Loyal'
             WHEN segment IN ('Potential Loyalist', 'New Customers', 'Promising') THEN 'Growing'
             WHEN segment IN ('At Risk', 'About To Sleep', 'Need Attention') THEN 'At Risk'
             ELSE 'Lost' END AS loyalty_pattern,
        CASE WHEN recency > 300 AND frequency <= 2 THEN 'HIGH RISK - Churned'
             WHEN frequency > t.freq_threshold AND monetary < t.low_spend_threshold
                 THEN 'SUSPICIOUS - High Freq Low Spend'
             WHEN recency > 180 AND monetary > 5000 THEN 'ALERT - High Value Going Inactive'
             WHEN monetary = 0 THEN 'ALERT - Zero Spend'
             ELSE 'NORMAL' END AS anomaly_flag
    FROM dashboard_rows d CROSS JOIN dashboard_thresholds t
),
default_view AS (
    SELECT * FROM dashboard_labelled WHERE value_tier IS NOT NULL
)
