-- selection_coverage
-- needs: dashboard_labelled
SELECT
    count(*) FILTER (WHERE segment IN ('Loyal Customers', 'At Risk') AND country IN ('Ardenia', 'Borvale', 'Cestrany', 'Dunmoor', 'Eskaria') AND value_tier IN ('High Value', 'Premium') AND regexp_matches(CAST(customer_id AS VARCHAR), '1.5')) AS shown,
    count(*) AS total
FROM dashboard_labelled
