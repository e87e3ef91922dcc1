-- anomaly_thresholds
-- needs: batch_rows
SELECT
    avg(frequency) AS mean_frequency,
    stddev_samp(frequency) AS sd_frequency,
    avg(monetary) AS mean_monetary,
    stddev_samp(monetary) AS sd_monetary,
    avg(frequency) + 2 * stddev_samp(frequency) AS freq_threshold,
    avg(monetary) - stddev_samp(monetary) AS low_spend_threshold
FROM batch_rows
