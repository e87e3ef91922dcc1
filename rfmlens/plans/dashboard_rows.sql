-- Dashboard rows: segment present and not a pandas missing-value text, three measures parse.
dashboard_rows AS (
    SELECT
        customer_id,
        recency_d AS recency,
        frequency_d AS frequency,
        monetary_d AS monetary,
        group_rfm,
        CASE WHEN country IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE country END AS country,
        segment
    FROM snapshot_parsed
    WHERE segment IS NOT NULL
      AND segment NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND recency_d IS NOT NULL AND frequency_d IS NOT NULL AND monetary_d IS NOT NULL
)
