-- saved_view_coverage
-- needs: dashboard_labelled
matched AS (
    SELECT v.view_id, v.search, d.customer_id
    FROM saved_views v JOIN default_view d
      ON (v.segments IS NULL OR list_contains(v.segments, d.segment))
      AND (v.countries IS NULL OR coalesce(list_contains(v.countries, d.country), false))
      AND (v.tiers IS NULL OR coalesce(list_contains(v.tiers, d.value_tier), false))
)
SELECT v.view_id,
    count(m.view_id) AS faceted,
    count(*) FILTER (WHERE m.view_id IS NOT NULL AND (v.search IS NULL OR v.search = ''
        OR regexp_matches(CAST(m.customer_id AS VARCHAR), v.search))) AS shown,
    (SELECT count(*) FROM dashboard_labelled) AS total
FROM saved_views v LEFT JOIN matched m ON m.view_id = v.view_id
GROUP BY v.view_id
