-- segment_migration
-- needs: segments_by_quarter
SELECT now.as_of, before.segment AS from_segment, now.segment AS to_segment, count(*) AS customers
FROM segments_then now
LEFT JOIN segments_then before
    ON before.customer_id = now.customer_id AND before.as_of = now.as_of - INTERVAL 3 MONTH
GROUP BY ALL
