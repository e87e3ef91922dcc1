-- anomaly_by_country
-- needs: batch_labelled
SELECT country, anomaly_flag, customers,
    CASE WHEN sum(customers) OVER (PARTITION BY country) > 0 THEN (sum(CASE WHEN anomaly_flag <> 'NORMAL' THEN customers ELSE 0 END) OVER (PARTITION BY country) * 20000 + sum(customers) OVER (PARTITION BY country)) // (2 * sum(customers) OVER (PARTITION BY country)) / 100.0 END AS country_flagged_pct
FROM (SELECT country, anomaly_flag, count(*) AS customers FROM batch_labelled GROUP BY country, anomaly_flag)
