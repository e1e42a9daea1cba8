SELECT
    msg_partition, msg_offset,
    cell_name, tool, tool_version, metric, value, "timestamp", run_id, git_sha, ingested_at
FROM ${parsed_messages}
