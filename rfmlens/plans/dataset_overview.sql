-- dataset_overview
SELECT c.position, c.column_name, c.data_type, s.row_count, 10 AS column_count
FROM (VALUES
    (1, 'customer_id', 'bigint'), (2, 'recency', 'string'), (3, 'frequency', 'string'),
    (4, 'monetary', 'string'), (5, 'rank_r', 'string'), (6, 'rank_f', 'string'),
    (7, 'rank_m', 'string'), (8, 'group_rfm', 'string'), (9, 'country', 'string'),
    (10, 'segment', 'string')
) AS c(position, column_name, data_type)
CROSS JOIN (SELECT count(*) AS row_count FROM rfm_snapshot) AS s
