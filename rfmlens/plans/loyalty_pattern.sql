-- loyalty_pattern
-- needs: batch_labelled
SELECT customer_id, segment, loyalty_pattern FROM batch_labelled
