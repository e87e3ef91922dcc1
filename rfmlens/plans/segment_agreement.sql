-- segment_agreement
-- needs: batch_rows, ledger_scores
pairs AS (
    SELECT b.segment AS exported_segment, s.segment AS derived_segment
    FROM batch_rows b JOIN ledger_scores s ON s.customer_id = b.customer_id
)
SELECT exported_segment, derived_segment, customers,
    CASE WHEN sum(customers) OVER (PARTITION BY exported_segment) > 0
         THEN (customers * 20000 + sum(customers) OVER (PARTITION BY exported_segment))
              // (2 * sum(customers) OVER (PARTITION BY exported_segment)) / 100.0 END AS share_of_exported
FROM (SELECT exported_segment, derived_segment, count(*) AS customers FROM pairs
      GROUP BY exported_segment, derived_segment)
