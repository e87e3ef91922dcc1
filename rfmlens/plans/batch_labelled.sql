-- Batch rows with band, tier, stage and anomaly flag (thresholds over all batch rows).
batch_thresholds AS (
    SELECT
        avg(frequency) + 2 * stddev_samp(frequency) AS freq_threshold,
        avg(monetary) - stddev_samp(monetary) AS low_spend_threshold
    FROM batch_rows
),
batch_labelled AS (
    SELECT
        b.*,
        CASE WHEN recency <= 30 THEN 'Very Recent (0-30d)'
             WHEN recency <= 90 THEN 'Recent (31-90d)'
             WHEN recency <= 180 THEN 'Moderate (91-180d)'
             WHEN recency <= 270 THEN 'Inactive (181-270d)'
             ELSE 'Dormant (270d+)' END AS activity_window,
        CASE WHEN monetary >= 5000 THEN 'Premium'
             WHEN monetary >= 1000 THEN 'High Value'
             WHEN monetary >= 200 THEN 'Mid Value'
             ELSE 'Low Value' END AS value_tier,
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
    FROM batch_rows b CROSS JOIN batch_thresholds t
)
