SELECT
    cell_name, metric,
    CASE
        WHEN spec_limits.metric IS NULL THEN 'no specification'
        WHEN lower_limit IS NULL AND upper_limit IS NULL THEN 'no limits'
        WHEN lower_limit > upper_limit THEN 'swapped limits'
    END AS gap,
    count(*) AS records, min(value) AS min_value, max(value) AS max_value
FROM dataset_records LEFT JOIN spec_limits USING (cell_name, metric)
WHERE gap IS NOT NULL
GROUP BY ALL
