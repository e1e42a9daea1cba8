SELECT run_id, git_sha, delta_version, row_count, processed_at FROM lineage_index WHERE run_id = 'run_7c41e9b2'
