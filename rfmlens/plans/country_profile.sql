-- country_profile
-- needs: batch_rows
SELECT country, count(*) AS customers, CASE WHEN count(monetary) > 0 THEN sign(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * 100 + count(monetary) * 100000000) // (2 * count(monetary) * 100000000)) / 100.0 END AS avg_spend, CASE WHEN count(frequency) > 0 THEN sign(CAST(sum(CAST(frequency AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(frequency AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * 10 + count(frequency) * 100000000) // (2 * count(frequency) * 100000000)) / 10.0 END AS avg_freq
FROM batch_rows GROUP BY country
ORDER BY customers DESC, country NULLS LAST LIMIT 10
