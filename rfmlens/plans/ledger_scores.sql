-- Customers derived from the invoice log, scored into quintile ranks and segments.
ledger_scored_input AS (SELECT * FROM ledger_customers WHERE frequency >= 1),
ledger_n_rows AS (SELECT count(*) AS n FROM ledger_scored_input),
ledger_recency_cdf AS (SELECT recency AS v, count(*) OVER (ORDER BY recency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le FROM ledger_scored_input),
ledger_frequency_cdf AS (SELECT frequency AS v, count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le FROM ledger_scored_input),
ledger_monetary_cdf AS (SELECT monetary AS v, count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le FROM ledger_scored_input),
ledger_cuts AS (
    SELECT
        (SELECT min(v) FROM ledger_recency_cdf WHERE le * 5 >= n * 1) AS r1,
        (SELECT min(v) FROM ledger_recency_cdf WHERE le * 5 >= n * 2) AS r2,
        (SELECT min(v) FROM ledger_recency_cdf WHERE le * 5 >= n * 3) AS r3,
        (SELECT min(v) FROM ledger_recency_cdf WHERE le * 5 >= n * 4) AS r4,
        (SELECT min(v) FROM ledger_frequency_cdf WHERE le * 5 >= n * 1) AS f1,
        (SELECT min(v) FROM ledger_frequency_cdf WHERE le * 5 >= n * 2) AS f2,
        (SELECT min(v) FROM ledger_frequency_cdf WHERE le * 5 >= n * 3) AS f3,
        (SELECT min(v) FROM ledger_frequency_cdf WHERE le * 5 >= n * 4) AS f4,
        (SELECT min(v) FROM ledger_monetary_cdf WHERE le * 5 >= n * 1) AS m1,
        (SELECT min(v) FROM ledger_monetary_cdf WHERE le * 5 >= n * 2) AS m2,
        (SELECT min(v) FROM ledger_monetary_cdf WHERE le * 5 >= n * 3) AS m3,
        (SELECT min(v) FROM ledger_monetary_cdf WHERE le * 5 >= n * 4) AS m4
    FROM ledger_n_rows
),
ledger_ranked AS (
    SELECT s.*,
        CAST(1 + (recency <= r1)::INT + (recency <= r2)::INT + (recency <= r3)::INT + (recency <= r4)::INT AS INTEGER) AS rank_r,
        CAST(1 + (frequency > f1)::INT + (frequency > f2)::INT + (frequency > f3)::INT + (frequency > f4)::INT AS INTEGER) AS rank_f,
        CAST(1 + (monetary > m1)::INT + (monetary > m2)::INT + (monetary > m3)::INT + (monetary > m4)::INT AS INTEGER) AS rank_m
    FROM ledger_scored_input s CROSS JOIN ledger_cuts
),
ledger_scores AS (
SELECT customer_id, recency, frequency, monetary, rank_r, rank_f, rank_m,
    CAST(rank_r AS VARCHAR) || CAST(rank_f AS VARCHAR) || CAST(rank_m AS VARCHAR) AS group_rfm,
    country,
    CASE WHEN rank_r = 5 AND rank_f = 5 AND rank_m = 5 THEN 'Champion'
         WHEN rank_r >= 3 AND rank_f >= 4 THEN 'Loyal Customers'
         WHEN rank_r >= 4 AND rank_m = 5 THEN 'Recent High Spender'
         WHEN rank_r >= 4 AND rank_f >= 2 THEN 'Potential Loyalist'
         WHEN rank_r = 5 THEN 'New Customers'
         WHEN rank_r = 4 THEN 'Promising'
         WHEN rank_r = 3 AND rank_f >= 2 THEN 'Need Attention'
         WHEN rank_r <= 2 AND rank_f >= 3 THEN 'At Risk'
         WHEN rank_r >= 2 THEN 'About To Sleep'
         ELSE 'Lost Lowest' END AS segment
FROM ledger_ranked
)
