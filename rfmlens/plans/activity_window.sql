-- activity_window
-- needs: batch_labelled
SELECT customer_id, recency, activity_window FROM batch_labelled
