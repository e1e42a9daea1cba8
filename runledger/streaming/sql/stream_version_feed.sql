SELECT
    cell_name, count(*) AS records, min(value) AS min_value, max(value) AS max_value,
    min(delta_version) AS first_version, max(delta_version) AS last_version,
    last(run_id ORDER BY delta_version, msg_partition, msg_offset) AS last_run_id,
    last(git_sha ORDER BY delta_version, msg_partition, msg_offset) AS last_git_sha
FROM dataset_records
GROUP BY cell_name
