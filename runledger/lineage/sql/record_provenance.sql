SELECT
    delta_version, msg_partition, msg_offset, run_id, tool_version, git_sha, committed_at, batch_id,
    authored_at AS code_authored_at,
    committed_at IS NOT NULL AND batch_id IS NOT NULL AND authored_at IS NOT NULL AND coalesce(tool_version, '') <> ''
        AS fully_traced
FROM dataset_records
LEFT JOIN (SELECT delta_version, committed_at FROM dataset_commits) USING (delta_version)
LEFT JOIN (SELECT delta_version, run_id, arg_min(batch_id, id) AS batch_id FROM lineage_index GROUP BY ALL)
    USING (delta_version, run_id)
LEFT JOIN code_commits USING (git_sha)
