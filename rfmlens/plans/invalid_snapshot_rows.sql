-- invalid_snapshot_rows
-- needs: snapshot_parsed
SELECT _c0, customer_id, 'segment_missing' AS reason, segment AS bad_value
FROM snapshot_parsed WHERE segment IS NULL OR segment = 'NULL'
UNION ALL
SELECT _c0, customer_id, 'segment_unknown', segment FROM snapshot_parsed
WHERE segment <> 'NULL' AND segment NOT IN ('Champion', 'Loyal Customers', 'Recent High Spender',
    'Potential Loyalist', 'New Customers', 'Promising', 'Need Attention', 'At Risk', 'About To Sleep', 'Lost Lowest')
UNION ALL
SELECT _c0, customer_id, 'recency_unparsed', recency_raw FROM snapshot_parsed WHERE recency_d IS NULL
UNION ALL
SELECT _c0, customer_id, 'frequency_unparsed', frequency_raw FROM snapshot_parsed WHERE frequency_d IS NULL
UNION ALL
SELECT _c0, customer_id, 'monetary_unparsed', monetary_raw FROM snapshot_parsed WHERE monetary_d IS NULL
UNION ALL
SELECT _c0, customer_id, 'country_missing', country FROM snapshot_parsed
WHERE country IS NULL OR regexp_replace(country, '^\s+|\s+$', '', 'g') = ''
