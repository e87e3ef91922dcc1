-- export_filtered_customers
-- needs: dashboard_labelled
SELECT customer_id, recency, frequency, monetary, country, segment, activity_window, value_tier, loyalty_pattern, anomaly_flag FROM default_view WHERE regexp_matches(CAST(customer_id AS VARCHAR), '1.5')
