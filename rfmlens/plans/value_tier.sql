-- value_tier
-- needs: batch_labelled
SELECT customer_id, monetary, value_tier FROM batch_labelled
