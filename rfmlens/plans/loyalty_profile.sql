-- loyalty_profile
-- needs: batch_labelled
SELECT loyalty_pattern, count(*) AS customers, CASE WHEN count(monetary) > 0 THEN sign(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(monetary AS DECIMAL(22,8))) * 100000000 AS HUGEINT)) * 100 + count(monetary) * 100000000) // (2 * count(monetary) * 100000000)) / 100.0 END AS avg_spend
FROM batch_labelled GROUP BY loyalty_pattern
