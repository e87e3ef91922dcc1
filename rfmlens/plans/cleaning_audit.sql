-- cleaning_audit
SELECT
    count(*) AS rows_before,
    count(*) FILTER (WHERE segment IS NOT NULL AND segment <> 'NULL') AS rows_after,
    count(*) - count(*) FILTER (WHERE segment IS NOT NULL AND segment <> 'NULL') AS rows_removed
FROM rfm_snapshot
