WITH indexed AS (
    SELECT * FROM lineage_index QUALIFY row_number() OVER (PARTITION BY delta_version, run_id ORDER BY id) = 1
), logged AS (
    SELECT * FROM lineage_log
    QUALIFY row_number() OVER (
        PARTITION BY delta_version, run_id ORDER BY processed_at, batch_id, git_sha, row_count
    ) = 1
)
SELECT
    delta_version, run_id, id, i.batch_id, i.git_sha, i.row_count, i.processed_at,
    CASE WHEN l.batch_id IS NULL THEN 'index' ELSE 'both' END AS found_in
FROM indexed AS i LEFT JOIN logged AS l USING (delta_version, run_id)
UNION ALL
SELECT
    delta_version, run_id,
    (SELECT coalesce(max(id), 0) FROM lineage_index) + row_number() OVER (ORDER BY delta_version, run_id),
    batch_id, git_sha, row_count, processed_at, 'log'
FROM logged ANTI JOIN indexed USING (delta_version, run_id)
