WITH latest AS (
    SELECT *, row_number() OVER (ORDER BY delta_version, msg_partition, msg_offset) AS place
    FROM dataset_records
    QUALIFY row_number() OVER (
        PARTITION BY cell_name, metric ORDER BY delta_version DESC, msg_partition DESC, msg_offset DESC
    ) = 1
), judged AS (
    SELECT *, value < lower_limit OR value > upper_limit AS fails
    FROM spec_limits LEFT JOIN latest USING (cell_name, metric)
)
SELECT
    cell_name,
    count(*) AS specified, count(value) AS simulated, count(*) FILTER (fails) AS failing,
    arg_max(metric, place) FILTER (fails) AS failing_metric,
    arg_max(run_id, place) FILTER (fails) AS failing_run_id,
    CASE WHEN failing > 0 THEN 'fail' WHEN simulated < specified THEN 'incomplete' ELSE 'pass' END AS status
FROM judged
GROUP BY cell_name
