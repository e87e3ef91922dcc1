-- facet_options
-- needs: dashboard_labelled
SELECT DISTINCT 'segment' AS facet, segment AS value FROM dashboard_labelled WHERE segment IS NOT NULL
UNION ALL
SELECT DISTINCT 'country' AS facet, country AS value FROM dashboard_labelled WHERE country IS NOT NULL
UNION ALL
SELECT 'tier' AS facet, t AS value FROM (VALUES ('Low Value'), ('Mid Value'), ('High Value'), ('Premium')) AS v(t)
