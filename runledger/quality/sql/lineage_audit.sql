WITH stored AS (
    SELECT
        delta_version, run_id,
        count(*) AS stored_rows,
        sum(count(*)) OVER (PARTITION BY delta_version) AS version_rows,
        list(DISTINCT coalesce(git_sha, 'unknown')) AS shas
    FROM dataset_records
    GROUP BY delta_version, run_id
), pairs AS (
    SELECT
        delta_version, run_id,
        coalesce(max(stored_rows), 0) AS stored_rows,
        count(id) AS lineage_rows,
        bool_or(row_count <> version_rows) AS has_wrong_count,
        bool_or(NOT list_contains(shas, git_sha)) AS has_other_code
    FROM stored FULL JOIN lineage_index USING (delta_version, run_id)
    GROUP BY ALL
), findings AS (
    SELECT delta_version, run_id, unnest([
        CASE WHEN lineage_rows = 0 THEN 'missing' END,
        CASE WHEN stored_rows = 0 THEN 'stray' END,
        CASE WHEN lineage_rows > 1 THEN 'repeated' END,
        CASE WHEN has_wrong_count THEN 'wrong_count' END,
        CASE WHEN has_other_code THEN 'other_code' END
    ]) AS finding, stored_rows, lineage_rows
    FROM pairs
)
SELECT * FROM findings WHERE finding IS NOT NULL
