SELECT cell_name, tool, metric, value, run_id, git_sha
FROM dataset_records
ORDER BY msg_partition, msg_offset, delta_version
LIMIT 5
