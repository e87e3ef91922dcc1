SELECT CAST(row_number() OVER () AS INTEGER) AS position, * EXCLUDE (_c0)
FROM (SELECT * FROM rfm_snapshot ORDER BY ALL NULLS LAST LIMIT 5)
