-- segment_distribution
-- needs: batch_rows
SELECT segment, customer_count, CASE WHEN sum(customer_count) OVER () > 0 THEN (customer_count * 20000 + sum(customer_count) OVER ()) // (2 * sum(customer_count) OVER ()) / 100.0 END AS percentage
FROM (SELECT segment, count(*) AS customer_count FROM batch_rows GROUP BY segment)
