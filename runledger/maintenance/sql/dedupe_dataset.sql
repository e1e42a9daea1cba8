SELECT
    cell_name, tool, tool_version, metric, value, "timestamp", run_id, git_sha, ingested_at,
    delta_version, msg_partition, msg_offset,
    count(*) OVER same_record AS copies
FROM dataset_records
WINDOW same_record AS (
    PARTITION BY cell_name, tool, tool_version, metric, value, "timestamp", run_id, git_sha, ingested_at
)
QUALIFY row_number() OVER (same_record ORDER BY delta_version, msg_partition, msg_offset) = 1
