SELECT CAST(isodow(invoice_ts) AS INTEGER) AS weekday, CAST(hour(invoice_ts) AS INTEGER) AS hour,
  count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers
FROM order_lines WHERE NOT starts_with(invoice_no, 'C') GROUP BY ALL
