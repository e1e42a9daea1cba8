SELECT run_id, delta_version, id IS NOT NULL AS found, git_sha, row_count, processed_at
FROM (SELECT DISTINCT original_record.run_id AS run_id FROM dead_letters) LEFT JOIN lineage_index USING (run_id)
WHERE run_id <> ''
QUALIFY row_number() OVER (PARTITION BY run_id, delta_version ORDER BY id) = 1
