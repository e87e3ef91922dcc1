-- Customer measures derived from the invoice log: copies once, guests left out.
ledger_lines AS (
    SELECT DISTINCT * FROM order_lines WHERE customer_id IS NOT NULL
),
ledger_invoices AS (
    SELECT
        customer_id, invoice_no,
        max(invoice_ts) AS invoice_ts,
        sum(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2))) AS amount,
        NOT starts_with(invoice_no, 'C') AS purchase
    FROM ledger_lines
    GROUP BY customer_id, invoice_no
),
ledger_country_counts AS (
    SELECT customer_id, country, count(DISTINCT invoice_no) AS invoices
    FROM ledger_lines GROUP BY customer_id, country
),
ledger_main_country AS (
    SELECT customer_id, country FROM (
        SELECT customer_id, country,
               row_number() OVER (PARTITION BY customer_id ORDER BY invoices DESC, country) AS rn
        FROM ledger_country_counts
    ) WHERE rn = 1
),
ledger_customers AS (
    SELECT
        i.customer_id,
        CAST(date_diff('day', CAST(max(CASE WHEN purchase THEN invoice_ts END) AS DATE), DATE '2027-01-01') AS INTEGER) AS recency,
        CAST(count(*) FILTER (WHERE purchase) AS BIGINT) AS frequency,
        coalesce(CAST(round(sum(amount), 2) AS DOUBLE), 0) AS monetary,
        c.country
    FROM ledger_invoices i JOIN ledger_main_country c USING (customer_id)
    GROUP BY i.customer_id, c.country
)
