-- anomaly_summary
-- needs: batch_labelled
SELECT anomaly_flag, customers, CASE WHEN sum(customers) OVER () > 0 THEN (customers * 20000 + sum(customers) OVER ()) // (2 * sum(customers) OVER ()) / 100.0 END AS percentage
FROM (SELECT anomaly_flag, count(*) AS customers FROM batch_labelled GROUP BY anomaly_flag)
