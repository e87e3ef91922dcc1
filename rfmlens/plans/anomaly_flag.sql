-- anomaly_flag
-- needs: batch_labelled
SELECT customer_id, recency, frequency, monetary, anomaly_flag FROM batch_labelled
