-- preview_customers
-- needs: dashboard_labelled
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS LAST, recency NULLS LAST, frequency NULLS LAST,
        monetary NULLS LAST, segment NULLS LAST) AS INTEGER) AS position,
    customer_id, frequency, recency, monetary, segment
FROM default_view QUALIFY position <= 10
