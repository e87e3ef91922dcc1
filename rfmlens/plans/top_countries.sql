-- top_countries
-- needs: dashboard_labelled
SELECT country, count(*) AS customers FROM default_view WHERE country IS NOT NULL
GROUP BY country ORDER BY customers DESC, country LIMIT 10
