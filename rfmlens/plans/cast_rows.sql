-- Batch typing: integers truncated toward zero, NULL outside the INT range.
cast_rows AS (
    SELECT
        customer_id,
        CASE WHEN recency_d > -2147483649 AND recency_d < 2147483648
             THEN CAST(trunc(recency_d) AS INTEGER) END AS recency,
        CASE WHEN frequency_d > -2147483649 AND frequency_d < 2147483648
             THEN CAST(trunc(frequency_d) AS INTEGER) END AS frequency,
        monetary_d AS monetary,
        CASE WHEN rank_r_d > -2147483649 AND rank_r_d < 2147483648
             THEN CAST(trunc(rank_r_d) AS INTEGER) END AS rank_r,
        CASE WHEN rank_f_d > -2147483649 AND rank_f_d < 2147483648
             THEN CAST(trunc(rank_f_d) AS INTEGER) END AS rank_f,
        CASE WHEN rank_m_d > -2147483649 AND rank_m_d < 2147483648
             THEN CAST(trunc(rank_m_d) AS INTEGER) END AS rank_m,
        group_rfm, country, segment
    FROM snapshot_parsed
)
