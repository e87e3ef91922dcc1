-- coerce_measures
-- needs: dashboard_rows
SELECT customer_id, recency, frequency, monetary, group_rfm, country, segment FROM dashboard_rows
