-- describe_measures
-- needs: dashboard_labelled
SELECT 'frequency' AS measure, count(frequency) AS count, CASE WHEN count(frequency) > 0 THEN sign(CAST(sum(CAST(frequency AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(frequency AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * 100 + count(frequency) * 100000000) // (2 * count(frequency) * 100000000)) / 100.0 END AS mean,
    round(stddev_samp(frequency), 2) AS std, round(min(frequency), 2) AS min,
    round(quantile_cont(frequency, 0.25), 2) AS q25, round(quantile_cont(frequency, 0.5), 2) AS q50,
    round(quantile_cont(frequency, 0.75), 2) AS q75, round(max(frequency), 2) AS max
FROM default_view
UNION ALL
SELECT 'recency' AS measure, count(recency) AS count, CASE WHEN count(recency) > 0 THEN sign(CAST(sum(CAST(recency AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(recency AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * 100 + count(recency) * 100000000) // (2 * count(recency) * 100000000)) / 100.0 END AS mean,
    round(stddev_samp(recency), 2) AS std, round(min(recency), 2) AS min,
    round(quantile_cont(recency, 0.25), 2) AS q25, round(quantile_cont(recency, 0.5), 2) AS q50,
    round(quantile_cont(recency, 0.75), 2) AS q75, round(max(recency), 2) AS max
FROM default_view
UNION ALL
SELECT 'monetary' AS measure, count(monetary) AS count, CASE WHEN count(monetary) > 0 THEN sign(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * 100 + count(monetary) * 100000000) // (2 * count(monetary) * 100000000)) / 100.0 END AS mean,
    round(stddev_samp(monetary), 2) AS std, round(min(monetary), 2) AS min,
    round(quantile_cont(monetary, 0.25), 2) AS q25, round(quantile_cont(monetary, 0.5), 2) AS q50,
    round(quantile_cont(monetary, 0.75), 2) AS q75, round(max(monetary), 2) AS max
FROM default_view
