-- The customer file with every measure and rank parsed leniently to DOUBLE.
snapshot_parsed AS (
    SELECT
        _c0, customer_id, recency AS recency_raw, frequency AS frequency_raw,
        monetary AS monetary_raw, group_rfm, country, segment,
        CASE WHEN regexp_matches(regexp_replace(recency, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(recency, '^\s+|\s+$', '', 'g') AS DOUBLE))
             THEN TRY_CAST(regexp_replace(recency, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS recency_d,
        CASE WHEN regexp_matches(regexp_replace(frequency, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(frequency, '^\s+|\s+$', '', 'g') AS DOUBLE))
             THEN TRY_CAST(regexp_replace(frequency, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS frequency_d,
        CASE WHEN regexp_matches(regexp_replace(monetary, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(monetary, '^\s+|\s+$', '', 'g') AS DOUBLE))
             THEN TRY_CAST(regexp_replace(monetary, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS monetary_d,
        CASE WHEN regexp_matches(regexp_replace(rank_r, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(rank_r, '^\s+|\s+$', '', 'g') AS DOUBLE))
             THEN TRY_CAST(regexp_replace(rank_r, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rank_r_d,
        CASE WHEN regexp_matches(regexp_replace(rank_f, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(rank_f, '^\s+|\s+$', '', 'g') AS DOUBLE))
             THEN TRY_CAST(regexp_replace(rank_f, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rank_f_d,
        CASE WHEN regexp_matches(regexp_replace(rank_m, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(regexp_replace(rank_m, '^\s+|\s+$', '', 'g') AS DOUBLE))
             THEN TRY_CAST(regexp_replace(rank_m, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rank_m_d
    FROM rfm_snapshot
)
