-- Segments of all customers at the first day of each quarter, scored from earlier lines only.
known_lines AS (SELECT DISTINCT * FROM order_lines WHERE customer_id IS NOT NULL),
score_dates AS (SELECT CAST(unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2027-01-02', INTERVAL 3 MONTH)) AS DATE) AS as_of),
measures_then AS (
    SELECT as_of, customer_id,
        count(DISTINCT invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS frequency,
        date_diff('day', CAST(max(invoice_ts) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS DATE), as_of) AS recency,
        coalesce(sum(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2))), 0) AS monetary
    FROM known_lines JOIN score_dates ON invoice_ts < as_of
    GROUP BY as_of, customer_id
),
buyers_then AS (SELECT * FROM measures_then WHERE frequency >= 1),
cuts_then AS (
    SELECT as_of,
        quantile_disc(recency, [0.2, 0.4, 0.6, 0.8]) AS r,
        quantile_disc(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
        quantile_disc(monetary, [0.2, 0.4, 0.6, 0.8]) AS m
    FROM buyers_then GROUP BY as_of
),
ranks_then AS (
    SELECT b.as_of, customer_id,
        1 + len(list_filter(r, lambda x: recency <= x)) AS r,
        1 + len(list_filter(f, lambda x: frequency > x)) AS f,
        1 + len(list_filter(m, lambda x: monetary > x)) AS m
    FROM buyers_then b JOIN cuts_then USING (as_of)
),
segments_then AS (
    SELECT as_of, customer_id,
        CASE WHEN r = 5 AND f = 5 AND m = 5 THEN 'Champion'
             WHEN r >= 3 AND f >= 4 THEN 'Loyal Customers'
             WHEN r >= 4 AND m = 5 THEN 'Recent High Spender'
             WHEN r >= 4 AND f >= 2 THEN 'Potential Loyalist'
             WHEN r = 5 THEN 'New Customers'
             WHEN r = 4 THEN 'Promising'
             WHEN r = 3 AND f >= 2 THEN 'Need Attention'
             WHEN r <= 2 AND f >= 3 THEN 'At Risk'
             WHEN r >= 2 THEN 'About To Sleep'
             ELSE 'Lost Lowest' END AS segment
    FROM ranks_then
)
