-- anomaly_rate
-- needs: batch_labelled
SELECT flagged, total, CASE WHEN total > 0 THEN (flagged * 2000 + total) // (2 * total) / 10.0 END AS rate_pct
FROM (
    SELECT count(*) FILTER (WHERE anomaly_flag <> 'NORMAL') AS flagged, count(*) AS total
    FROM batch_labelled
)
