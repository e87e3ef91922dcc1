-- loyalty_rates
-- needs: dashboard_labelled
SELECT CASE WHEN count(*) > 0 THEN CAST((count(*) FILTER (WHERE loyalty_pattern = 'Loyal') * 200 + count(*)) // (2 * count(*)) AS BIGINT) END AS loyal_rate_pct,
    CASE WHEN count(*) > 0 THEN CAST((count(*) FILTER (WHERE loyalty_pattern = 'Growing') * 200 + count(*)) // (2 * count(*)) AS BIGINT) END AS growing_rate_pct
FROM default_view
