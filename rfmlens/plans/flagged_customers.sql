-- flagged_customers
-- needs: batch_labelled
SELECT customer_id, recency, frequency, monetary, country, segment, anomaly_flag
FROM batch_labelled WHERE anomaly_flag <> 'NORMAL'
