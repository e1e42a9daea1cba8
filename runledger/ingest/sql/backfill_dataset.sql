SELECT
    cell_name, tool, tool_version, metric, value, "timestamp", run_id, git_sha, ingested_at, msg_partition, msg_offset,
    dense_rank() OVER (ORDER BY batch_start) - 1 AS delta_version
FROM ${checked_messages}
WHERE is_valid
