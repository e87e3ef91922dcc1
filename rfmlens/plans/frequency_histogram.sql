-- frequency_histogram
-- needs: dashboard_labelled
kept AS (SELECT CAST(frequency AS DECIMAL(22,8)) AS x FROM default_view WHERE frequency < 500),
bounds AS (SELECT min(x) AS lo, max(x) AS hi FROM kept),
binned AS (
    SELECT CASE WHEN hi = lo THEN 0
                ELSE least(CAST(floor(CAST((x - lo) * 40 * 100000000 AS HUGEINT) // CAST((hi - lo) * 100000000 AS HUGEINT)) AS INTEGER), 39) END AS bin,
           lo, hi
    FROM kept CROSS JOIN bounds
)
SELECT bin,
    CAST(lo AS DOUBLE) + bin * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 40 AS bin_start,
    CAST(lo AS DOUBLE) + (bin + 1) * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 40 AS bin_end,
    count(*) AS customers
FROM binned GROUP BY bin, lo, hi
