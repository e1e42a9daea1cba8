SELECT
    msg_partition, msg_offset, cell_name, tool, tool_version, metric, value, "timestamp", run_id, git_sha, ingested_at,
    octet_length(payload) AS raw_bytes,
    array_to_string(errors, ', ') AS error
FROM ${checked_messages}
WHERE NOT is_valid
