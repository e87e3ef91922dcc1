-- batch_activity_report
-- needs: batch_labelled
SELECT customer_id, recency, frequency, monetary, group_rfm, country, segment,
    activity_window, value_tier, loyalty_pattern, anomaly_flag
FROM batch_labelled
