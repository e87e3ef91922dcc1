-- top_customers_by_frequency
-- needs: batch_rows
SELECT CAST(row_number() OVER (ORDER BY frequency DESC NULLS LAST, customer_id NULLS LAST,
        recency NULLS LAST, monetary NULLS LAST, segment NULLS LAST) AS INTEGER) AS position,
    customer_id, frequency, recency, monetary, segment
FROM batch_rows QUALIFY position <= 10
