-- anomaly_severity
-- needs: dashboard_labelled
SELECT customer_id, anomaly_flag,
    CASE WHEN contains(anomaly_flag, 'HIGH RISK') THEN 'high'
         WHEN contains(anomaly_flag, 'SUSPICIOUS') OR contains(anomaly_flag, 'ALERT') THEN 'medium'
         ELSE 'ok' END AS severity
FROM dashboard_labelled
