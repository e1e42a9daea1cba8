SELECT
    (SELECT count(*) FROM dataset_records) AS total_records,
    (SELECT count(DISTINCT run_id) FROM dataset_records) AS runs,
    count(*) AS versions,
    max(delta_version) AS latest_version,
    arg_max(committed_at, delta_version) AS latest_committed_at,
    arg_max(operation, delta_version) AS latest_operation,
    (SELECT count(*) FROM dataset_records ANTI JOIN dataset_commits USING (delta_version)) AS records_without_commit
FROM dataset_commits
