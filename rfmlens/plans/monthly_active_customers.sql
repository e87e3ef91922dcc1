-- monthly_active_customers
WITH purchase_lines AS (
    SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, customer_id, invoice_no,
           CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2)) AS amount
    FROM (SELECT DISTINCT * FROM order_lines)
    WHERE NOT starts_with(invoice_no, 'C')
)
SELECT month,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT invoice_no) AS purchase_invoices,
    CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM purchase_lines GROUP BY month
