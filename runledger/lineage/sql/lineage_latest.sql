SELECT row_number() OVER (ORDER BY id DESC) AS recency, run_id, git_sha, delta_version, row_count, processed_at
FROM lineage_index
QUALIFY recency <= 20
