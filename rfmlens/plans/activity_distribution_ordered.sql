-- activity_distribution_ordered
-- needs: dashboard_labelled
SELECT b.position, b.activity_window, count(v.activity_window) AS customers
FROM (VALUES (1, 'Very Recent (0-30d)'), (2, 'Recent (31-90d)'), (3, 'Moderate (91-180d)'),
             (4, 'Inactive (181-270d)'), (5, 'Dormant (270d+)')) AS b(position, activity_window)
LEFT JOIN default_view v ON v.activity_window = b.activity_window
GROUP BY b.position, b.activity_window
