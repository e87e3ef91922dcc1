-- drop_invalid_segments
SELECT * EXCLUDE (_c0) FROM rfm_snapshot WHERE segment IS NOT NULL AND segment <> 'NULL'
