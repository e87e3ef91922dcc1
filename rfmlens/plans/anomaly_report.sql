-- anomaly_report
-- needs: batch_labelled
SELECT
    CAST(row_number() OVER (ORDER BY anomaly_flag, customer_id NULLS LAST, recency NULLS LAST,
        frequency NULLS LAST, monetary NULLS LAST, country NULLS LAST, segment NULLS LAST) AS INTEGER) AS position,
    customer_id, frequency, recency, monetary, country, segment, anomaly_flag,
    CASE WHEN contains(anomaly_flag, 'HIGH RISK') THEN 'high'
         WHEN contains(anomaly_flag, 'SUSPICIOUS') OR contains(anomaly_flag, 'ALERT') THEN 'medium'
         ELSE 'ok' END AS severity,
    count(*) OVER () AS flagged_total
FROM batch_labelled
WHERE anomaly_flag <> 'NORMAL'
QUALIFY position <= 15
