WITH added AS (
    SELECT
        msg_partition, msg_offset,
        vals[list_position(keys, 'corner')] ->> '$' AS corner,
        vals[list_position(keys, 'temp_c')] AS number,
        vals[list_position(keys, 'converged')] AS truth
    FROM ${message_members}
)
SELECT
    cell_name, tool, tool_version, metric, value, "timestamp", run_id, git_sha, ingested_at, corner,
    CASE
        WHEN json_type(number) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (number ->> '$') IN ('NaN', 'Infinity', '-Infinity')
        THEN (number ->> '$')::DOUBLE
    END AS temp_c,
    CASE WHEN json_type(truth) = 'BOOLEAN' THEN truth::BOOLEAN END AS converged,
    msg_partition, msg_offset, NULL::BIGINT AS old_version
FROM ${checked_messages} JOIN added USING (msg_partition, msg_offset)
ANTI JOIN dataset_records USING (msg_partition, msg_offset)
WHERE is_valid
UNION ALL
SELECT
    cell_name, tool, tool_version, metric, value, "timestamp", run_id, git_sha, ingested_at, NULL, NULL, NULL,
    msg_partition, msg_offset, delta_version
FROM dataset_records
