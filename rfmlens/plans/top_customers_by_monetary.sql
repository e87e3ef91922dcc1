-- top_customers_by_monetary
-- needs: batch_rows
SELECT CAST(row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id NULLS LAST,
        frequency NULLS LAST, country NULLS LAST, segment NULLS LAST) AS INTEGER) AS position,
    customer_id, monetary, frequency, country, segment
FROM batch_rows QUALIFY position <= 10
