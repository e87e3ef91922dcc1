-- saved_view_kpis
-- needs: dashboard_labelled
matched AS (
    SELECT v.view_id, d.*
    FROM saved_views v JOIN default_view d
      ON (v.segments IS NULL OR list_contains(v.segments, d.segment))
      AND (v.countries IS NULL OR coalesce(list_contains(v.countries, d.country), false))
      AND (v.tiers IS NULL OR coalesce(list_contains(v.tiers, d.value_tier), false))
)
SELECT v.view_id,
    count(m.view_id) AS customers,
    count(DISTINCT m.country) AS countries,
    CASE WHEN count(m.monetary) > 0 THEN sign(CAST(sum(CAST(m.monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(m.monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * 100 + count(m.monetary) * 100000000) // (2 * count(m.monetary) * 100000000)) / 100.0 END AS avg_spend,
    count(*) FILTER (WHERE m.segment = 'Loyal Customers') AS loyal,
    count(*) FILTER (WHERE m.segment IN ('At Risk', 'About To Sleep')) AS at_risk,
    CASE WHEN count(m.view_id) > 0 THEN CAST((count(*) FILTER (WHERE m.anomaly_flag <> 'NORMAL') * 200 + count(m.view_id)) // (2 * count(m.view_id)) AS BIGINT) END AS anomaly_rate_pct
FROM saved_views v LEFT JOIN matched m ON m.view_id = v.view_id
GROUP BY v.view_id
