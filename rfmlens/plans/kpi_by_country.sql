-- kpi_by_country
-- needs: dashboard_labelled
SELECT country, count(*) AS customers, CASE WHEN count(monetary) > 0 THEN sign(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * 100 + count(monetary) * 100000000) // (2 * count(monetary) * 100000000)) / 100.0 END AS avg_spend,
    count(*) FILTER (WHERE segment = 'Loyal Customers') AS loyal,
    count(*) FILTER (WHERE segment IN ('At Risk', 'About To Sleep')) AS at_risk,
    CASE WHEN count(*) > 0 THEN CAST((count(*) FILTER (WHERE anomaly_flag <> 'NORMAL') * 200 + count(*)) // (2 * count(*)) AS BIGINT) END AS anomaly_rate_pct
FROM default_view WHERE country IS NOT NULL GROUP BY country
