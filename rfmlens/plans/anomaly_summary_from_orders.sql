-- anomaly_summary_from_orders
WITH stand_in AS (
    SELECT * FROM (WITH
scored_input AS (
    SELECT o.o_custkey AS customer_id,
        CAST(date_diff('day', max(CAST(o.o_orderdate AS DATE)), (SELECT max(CAST(o_orderdate AS DATE)) FROM orders)) AS INTEGER) AS recency,
        CAST(count(*) AS INTEGER) AS frequency,
        CAST(coalesce(sum(CASE WHEN o.o_orderpriority = '1-URGENT' THEN CAST(round(CAST(o.o_totalprice AS DECIMAL(18,2)) * 100) AS BIGINT) END), 0) // 200 AS DOUBLE) / 100 AS monetary,
        n.n_name AS country
    FROM orders o
    LEFT JOIN customer c ON c.c_custkey = o.o_custkey
    LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
    WHERE o.o_custkey IS NOT NULL
    GROUP BY o.o_custkey, n.n_name),
n_rows AS (SELECT count(*) AS n FROM scored_input),
recency_cdf AS (SELECT recency AS v, count(*) OVER (ORDER BY recency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le FROM scored_input),
frequency_cdf AS (SELECT frequency AS v, count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le FROM scored_input),
monetary_cdf AS (SELECT monetary AS v, count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le FROM scored_input),
cuts AS (
    SELECT
        (SELECT min(v) FROM recency_cdf WHERE le * 5 >= n * 1) AS r1,
        (SELECT min(v) FROM recency_cdf WHERE le * 5 >= n * 2) AS r2,
        (SELECT min(v) FROM recency_cdf WHERE le * 5 >= n * 3) AS r3,
        (SELECT min(v) FROM recency_cdf WHERE le * 5 >= n * 4) AS r4,
        (SELECT min(v) FROM frequency_cdf WHERE le * 5 >= n * 1) AS f1,
        (SELECT min(v) FROM frequency_cdf WHERE le * 5 >= n * 2) AS f2,
        (SELECT min(v) FROM frequency_cdf WHERE le * 5 >= n * 3) AS f3,
        (SELECT min(v) FROM frequency_cdf WHERE le * 5 >= n * 4) AS f4,
        (SELECT min(v) FROM monetary_cdf WHERE le * 5 >= n * 1) AS m1,
        (SELECT min(v) FROM monetary_cdf WHERE le * 5 >= n * 2) AS m2,
        (SELECT min(v) FROM monetary_cdf WHERE le * 5 >= n * 3) AS m3,
        (SELECT min(v) FROM monetary_cdf WHERE le * 5 >= n * 4) AS m4
    FROM n_rows
),
ranked AS (
    SELECT s.*,
        CAST(1 + (recency <= r1)::INT + (recency <= r2)::INT + (recency <= r3)::INT + (recency <= r4)::INT AS INTEGER) AS rank_r,
        CAST(1 + (frequency > f1)::INT + (frequency > f2)::INT + (frequency > f3)::INT + (frequency > f4)::INT AS INTEGER) AS rank_f,
        CAST(1 + (monetary > m1)::INT + (monetary > m2)::INT + (monetary > m3)::INT + (monetary > m4)::INT AS INTEGER) AS rank_m
    FROM scored_input s CROSS JOIN cuts
)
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
FROM ranked)
),
thresholds AS (
    SELECT avg(frequency) + 2 * stddev_samp(frequency) AS ft, avg(monetary) - stddev_samp(monetary) AS lt
    FROM stand_in
),
flagged AS (
    SELECT CASE WHEN recency > 300 AND frequency <= 2 THEN 'HIGH RISK - Churned'
                WHEN frequency > ft AND monetary < lt THEN 'SUSPICIOUS - High Freq Low Spend'
                WHEN recency > 180 AND monetary > 5000 THEN 'ALERT - High Value Going Inactive'
                WHEN monetary = 0 THEN 'ALERT - Zero Spend'
                ELSE 'NORMAL' END AS anomaly_flag
    FROM stand_in CROSS JOIN thresholds
)
SELECT anomaly_flag, customers, CASE WHEN sum(customers) OVER () > 0 THEN (customers * 20000 + sum(customers) OVER ()) // (2 * sum(customers) OVER ()) / 100.0 END AS percentage
FROM (SELECT anomaly_flag, count(*) AS customers FROM flagged GROUP BY anomaly_flag)
