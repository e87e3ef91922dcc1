-- ledger_anomaly_summary
-- needs: ledger_customers
thresholds AS (
    SELECT avg(frequency) + 2 * stddev_samp(frequency) AS ft, avg(monetary) - stddev_samp(monetary) AS lt
    FROM ledger_customers
),
flagged AS (
    SELECT CASE WHEN recency > 300 AND frequency <= 2 THEN 'HIGH RISK - Churned'
                WHEN frequency > ft AND monetary < lt THEN 'SUSPICIOUS - High Freq Low Spend'
                WHEN recency > 180 AND monetary > 5000 THEN 'ALERT - High Value Going Inactive'
                WHEN monetary = 0 THEN 'ALERT - Zero Spend'
                ELSE 'NORMAL' END AS anomaly_flag
    FROM ledger_customers CROSS JOIN thresholds
)
SELECT anomaly_flag, customers, CASE WHEN sum(customers) OVER () > 0 THEN (customers * 20000 + sum(customers) OVER ()) // (2 * sum(customers) OVER ()) / 100.0 END AS percentage
FROM (SELECT anomaly_flag, count(*) AS customers FROM flagged GROUP BY anomaly_flag)
