-- For each message to predict, its observed value and the plain mean of its cell, which the model has to match.
SELECT
    msg_partition, msg_offset, cell_name, metric,
    CASE WHEN NOT isnan(value) AND abs(value) < 100 THEN value END AS observed,
    coalesce(cell_mean, metric_mean, (SELECT avg(value) FROM dataset_records)) AS baseline
FROM ${parsed_messages}
ANTI JOIN dataset_records USING (msg_partition, msg_offset)
LEFT JOIN (SELECT cell_name, metric, avg(value) AS cell_mean FROM dataset_records GROUP BY ALL)
    USING (cell_name, metric)
LEFT JOIN (SELECT metric, avg(value) AS metric_mean FROM dataset_records GROUP BY ALL) USING (metric)
WHERE cell_name <> '' AND metric <> ''
