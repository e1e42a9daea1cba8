SELECT
    delta_version, run_id, tool, tool_version, git_sha,
    count(*) AS records,
    count(*) / sum(count(*)) OVER (PARTITION BY delta_version) AS version_share
FROM dataset_records
GROUP BY delta_version, run_id, tool, tool_version, git_sha
