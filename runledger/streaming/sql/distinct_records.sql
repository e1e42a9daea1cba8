SELECT DISTINCT cell_name, tool, tool_version, metric, value, "timestamp", run_id, git_sha, ingested_at
FROM ${checked_messages}
WHERE is_valid
