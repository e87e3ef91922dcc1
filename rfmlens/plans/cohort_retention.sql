-- Distinct buying months per customer, laid over a full grid of cohorts and later months.
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
  FROM order_lines WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')
), placed AS (
  SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
), grid AS (
  SELECT cohort_month, cohort_size, CAST(unnest(generate_series(
    cohort_month, (SELECT max(month) FROM months), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes
)
SELECT g.cohort_month, g.month,
  CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, g.cohort_size,
  count(p.customer_id) AS active,
  CAST((2 * 10000 * count(p.customer_id) + g.cohort_size) // (2 * g.cohort_size) AS DOUBLE) / 100 AS retention_pct
FROM grid g LEFT JOIN placed p ON p.cohort_month = g.cohort_month AND p.month = g.month
GROUP BY g.cohort_month, g.month, g.cohort_size
