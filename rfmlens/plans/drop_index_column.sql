-- drop_index_column
SELECT * EXCLUDE (_c0) FROM rfm_snapshot
