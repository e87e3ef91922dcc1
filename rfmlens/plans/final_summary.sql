-- final_summary
-- needs: batch_labelled
SELECT
    count(*) AS customers,
    (SELECT count(*) FROM (SELECT DISTINCT country FROM batch_labelled)) AS countries,
    (SELECT segment FROM batch_labelled GROUP BY segment ORDER BY count(*) DESC, segment NULLS LAST LIMIT 1) AS top_segment,
    (SELECT country FROM batch_labelled GROUP BY country ORDER BY count(*) DESC, country NULLS LAST LIMIT 1) AS top_country,
    count(*) FILTER (WHERE segment = 'Loyal Customers') AS loyal,
    count(*) FILTER (WHERE segment IN ('At Risk', 'About To Sleep')) AS at_risk,
    CASE WHEN count(monetary) > 0 THEN sign(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * 100 + count(monetary) * 100000000) // (2 * count(monetary) * 100000000)) / 100.0 END AS avg_spend,
    count(*) FILTER (WHERE anomaly_flag <> 'NORMAL') AS anomaly_count,
    CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE anomaly_flag <> 'NORMAL') * 2000 + count(*)) // (2 * count(*)) / 10.0 END AS anomaly_rate
FROM batch_labelled
