-- value_tier_bounded
-- needs: dashboard_labelled
SELECT customer_id, monetary, value_tier FROM dashboard_labelled
