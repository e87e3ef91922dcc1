-- spend_by_segment_at_purchase
-- needs: segments_by_quarter
SELECT CAST(date_trunc('quarter', invoice_ts) AS DATE) AS quarter, segment,
    count(DISTINCT k.customer_id) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS customers,
    count(DISTINCT invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS invoices,
    coalesce(CAST(round(sum(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2))), 2) AS DOUBLE), 0) AS revenue
FROM known_lines k
LEFT JOIN segments_then s ON s.customer_id = k.customer_id AND as_of = CAST(date_trunc('quarter', invoice_ts) AS DATE)
GROUP BY ALL
