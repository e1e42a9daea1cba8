WITH results AS (
    SELECT * FROM ${timed_records}
    UNION ALL BY NAME
    SELECT * FROM ${checked_messages} WHERE is_valid
)
SELECT
    cell_name, metric, tool, value, event_time, run_id, tool_version,
    CASE
        WHEN delta_version IS NOT NULL THEN 'kept'
        WHEN count(delta_version) OVER (PARTITION BY cell_name, metric, tool) > 0 THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM results
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cell_name, metric, tool
    ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC, delta_version DESC NULLS LAST
) = 1
