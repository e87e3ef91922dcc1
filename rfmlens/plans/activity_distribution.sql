-- activity_distribution
-- needs: batch_labelled
SELECT activity_window, count(*) AS customers FROM batch_labelled GROUP BY activity_window
