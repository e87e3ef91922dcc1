-- stream_segment_counts
SELECT segment, count(*) AS customer_count FROM rfm_snapshot
WHERE segment IS NOT NULL AND segment <> 'NULL' GROUP BY segment
