-- duplicate_customer_ids
SELECT customer_id, sum(copies) AS row_count, count(*) AS distinct_rows, count(*) = 1 AS exact_copies_only
FROM (SELECT customer_id, recency, frequency, monetary, rank_r, rank_f, rank_m, group_rfm, country, segment,
             count(*) AS copies
      FROM rfm_snapshot
      GROUP BY ALL)
GROUP BY customer_id HAVING sum(copies) >= 2
