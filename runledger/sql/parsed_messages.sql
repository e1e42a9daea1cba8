-- Each message with its nine record fields.
SELECT
    * EXCLUDE (keys, vals, number),
    vals[list_position(keys, 'cell_name')] ->> '$' AS cell_name,
    vals[list_position(keys, 'tool')] ->> '$' AS tool,
    vals[list_position(keys, 'tool_version')] ->> '$' AS tool_version,
    vals[list_position(keys, 'metric')] ->> '$' AS metric,
    CASE
        WHEN json_type(number) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (number ->> '$') IN ('NaN', 'Infinity', '-Infinity')
        THEN (number ->> '$')::DOUBLE
    END AS value,
    vals[list_position(keys, 'timestamp')] ->> '$' AS "timestamp",
    vals[list_position(keys, 'run_id')] ->> '$' AS run_id,
    vals[list_position(keys, 'git_sha')] ->> '$' AS git_sha,
    vals[list_position(keys, 'ingested_at')] ->> '$' AS ingested_at
FROM (SELECT *, vals[list_position(keys, 'value')] AS number FROM ${message_members})
