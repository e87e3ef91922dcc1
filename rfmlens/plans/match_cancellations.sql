-- Stock levels: a cancelled unit takes back the last unit that raised the running total to its level.
WITH changes AS (
    SELECT customer_id, stock_code, invoice_ts, invoice_no, sum(quantity)::BIGINT AS step
    FROM (SELECT DISTINCT * FROM order_lines)
    WHERE customer_id IS NOT NULL AND stock_code NOT IN ('SHIP', 'ADJ', 'FEE')
      AND CASE WHEN invoice_no LIKE 'C%' THEN quantity < 0 ELSE quantity > 0 END
    GROUP BY ALL
),
levels AS (
    SELECT *, (sum(step) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_ts, invoice_no))::BIGINT AS total
    FROM changes
),
units AS (
    SELECT *, unnest(range(least(total, total - step), greatest(total, total - step))) AS level FROM levels
),
matched AS (
    SELECT *, lag(invoice_no) OVER (PARTITION BY customer_id, stock_code, level ORDER BY invoice_ts, invoice_no) AS bought
    FROM units
)
SELECT customer_id, stock_code, invoice_no AS cancel_invoice, bought AS purchase_invoice, count(*) AS units
FROM matched
WHERE step < 0
GROUP BY ALL
