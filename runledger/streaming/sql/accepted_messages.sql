SELECT
    cell_name, tool, tool_version, metric, value, "timestamp", run_id, git_sha, ingested_at,
    msg_partition, msg_offset
FROM ${checked_messages}
WHERE is_valid
