-- dashboard_load
-- needs: dashboard_labelled
SELECT customer_id, recency, frequency, monetary, country, segment, activity_window, value_tier, loyalty_pattern, anomaly_flag FROM dashboard_labelled
