-- loyalty_funnel
-- needs: dashboard_labelled
SELECT position, loyalty_pattern, customers,
    customers * 100.0 / first_value(customers) OVER (ORDER BY position) AS pct_of_first
FROM (
    SELECT s.position, s.loyalty_pattern, count(*) AS customers
    FROM (VALUES (1, 'Loyal'), (2, 'Growing'), (3, 'At Risk'), (4, 'Lost')) AS s(position, loyalty_pattern)
    JOIN default_view v ON v.loyalty_pattern = s.loyalty_pattern
    GROUP BY s.position, s.loyalty_pattern
)
