WITH messages AS (
    SELECT tool, tool_version, msg_partition, msg_offset, 0 AS is_rejected FROM dataset_records
    UNION
    SELECT original_record.tool, original_record.tool_version, msg_partition, msg_offset, 1 FROM dead_letters
)
SELECT
    tool, tool_version,
    count(*) FILTER (is_rejected = 0) AS accepted,
    count(*) FILTER (is_rejected = 1) AS rejected,
    avg(is_rejected) AS reject_rate,
    any_value(tool_rate) AS tool_reject_rate
FROM (SELECT *, avg(is_rejected) OVER (PARTITION BY tool) AS tool_rate FROM messages)
GROUP BY tool, tool_version
