-- activity_by_segment
-- needs: batch_labelled
SELECT segment, activity_window, customers,
    CASE WHEN sum(customers) OVER (PARTITION BY segment) > 0 THEN (customers * 20000 + sum(customers) OVER (PARTITION BY segment)) // (2 * sum(customers) OVER (PARTITION BY segment)) / 100.0 END AS share_of_segment
FROM (SELECT segment, activity_window, count(*) AS customers FROM batch_labelled GROUP BY segment, activity_window)
