WITH members AS (
    SELECT broker_time, json_key, json_type(vals[list_position(keys, json_key)]) AS kind
    FROM (SELECT broker_time, keys, vals, unnest(list_distinct(keys)) AS json_key FROM ${message_members})
)
SELECT
    json_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' ELSE lower(kind) END
        AS json_type,
    count(*) AS messages,
    min(broker_time) AS first_seen,
    max(broker_time) AS last_seen,
    json_key IN (
        'cell_name', 'tool', 'tool_version', 'metric', 'value', 'timestamp', 'run_id', 'git_sha', 'ingested_at'
    )
        AS in_schema
FROM members
GROUP BY ALL
