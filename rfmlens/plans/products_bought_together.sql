-- products_bought_together
WITH items AS (
    SELECT DISTINCT invoice_no, stock_code FROM order_lines
    WHERE NOT starts_with(invoice_no, 'C') AND stock_code NOT IN ('SHIP', 'ADJ', 'FEE')
),
baskets AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
counts AS (SELECT stock_code, count(*) AS c FROM items GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS antecedent, b.stock_code AS consequent, count(*) AS together
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY 1, 2
)
SELECT antecedent, consequent, together AS baskets,
    together / n AS support,
    together / ca.c AS confidence,
    (together * n) / (ca.c * cb.c) AS lift
FROM pairs
JOIN counts ca ON ca.stock_code = antecedent
JOIN counts cb ON cb.stock_code = consequent
CROSS JOIN baskets
WHERE together * 1000 >= n
