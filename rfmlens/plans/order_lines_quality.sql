-- order_lines_quality
WITH counts AS (
    SELECT
        count(*) FILTER (WHERE customer_id IS NULL) AS guest_line,
        count(*) FILTER (WHERE unit_price IS NULL) AS price_missing,
        count(*) FILTER (WHERE unit_price = 0) AS price_zero,
        count(*) FILTER (WHERE unit_price < 0) AS price_negative,
        count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancellation,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS duplicate_copy,
        count(*) FILTER (WHERE loaded_at > invoice_ts + INTERVAL 24 HOUR) AS late_arrival,
        count(*) FILTER (WHERE description IS NULL OR trim(regexp_replace(description, '\s', ' ', 'g')) = '') AS description_missing
    FROM order_lines
)
SELECT reason, CAST(lines AS BIGINT) AS lines FROM counts
UNPIVOT (lines FOR reason IN (guest_line, price_missing, price_zero, price_negative, cancellation,
    duplicate_copy, late_arrival, description_missing))
