-- value_tier_share
-- needs: dashboard_labelled
SELECT value_tier, customers, CASE WHEN sum(customers) OVER () > 0 THEN (customers * 20000 + sum(customers) OVER ()) // (2 * sum(customers) OVER ()) / 100.0 END AS percentage
FROM (
    SELECT t.value_tier, count(v.value_tier) AS customers
    FROM (VALUES ('Low Value'), ('Mid Value'), ('High Value'), ('Premium')) AS t(value_tier)
    LEFT JOIN default_view v ON v.value_tier = t.value_tier
    GROUP BY t.value_tier
)
