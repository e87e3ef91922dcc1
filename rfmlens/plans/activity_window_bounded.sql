-- activity_window_bounded
-- needs: dashboard_labelled
SELECT customer_id, recency, activity_window FROM dashboard_labelled
