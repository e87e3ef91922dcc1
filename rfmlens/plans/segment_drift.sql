-- segment_drift
-- needs: ledger_scores
latest AS (
    SELECT customer_id, segment,
        trunc(TRY_CAST(nullif(trim(rank_r), 'NaN') AS DOUBLE)) AS r,
        trunc(TRY_CAST(nullif(trim(rank_f), 'NaN') AS DOUBLE)) AS f,
        trunc(TRY_CAST(nullif(trim(rank_m), 'NaN') AS DOUBLE)) AS m
    FROM rfm_snapshot
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _c0 DESC,
        segment NULLS LAST, rank_r NULLS LAST, rank_f NULLS LAST, rank_m NULLS LAST) = 1
)
SELECT coalesce(e.customer_id, s.customer_id) AS customer_id,
    e.customer_id IS NOT NULL AS in_export, s.customer_id IS NOT NULL AS in_log,
    e.segment AS exported_segment, s.segment AS recomputed_segment,
    CASE WHEN e.customer_id IS NOT NULL AND s.customer_id IS NOT NULL
         THEN e.segment IS DISTINCT FROM s.segment END AS segment_changed,
    CAST(s.rank_r - e.r AS BIGINT) AS rank_r_change,
    CAST(s.rank_f - e.f AS BIGINT) AS rank_f_change,
    CAST(s.rank_m - e.m AS BIGINT) AS rank_m_change
FROM latest e FULL JOIN ledger_scores s ON s.customer_id = e.customer_id
