-- filter_customers
-- needs: dashboard_labelled
SELECT customer_id, recency, frequency, monetary, country, segment, activity_window, value_tier, loyalty_pattern, anomaly_flag FROM dashboard_labelled WHERE segment IN ('Loyal Customers', 'At Risk') AND country IN ('Ardenia', 'Borvale', 'Cestrany', 'Dunmoor', 'Eskaria') AND value_tier IN ('High Value', 'Premium')
