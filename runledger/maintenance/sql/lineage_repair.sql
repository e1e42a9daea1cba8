WITH wanted AS (
    SELECT DISTINCT
        delta_version, run_id,
        count(*) OVER (PARTITION BY delta_version) AS version_rows,
        coalesce(min(git_sha) OVER (PARTITION BY delta_version), 'unknown') AS version_sha
    FROM dataset_records
), compared AS (
    SELECT *, CASE
        WHEN id IS NULL THEN 'insert'
        WHEN version_rows IS NULL OR id > min(id) OVER (PARTITION BY delta_version, run_id) THEN 'delete'
        WHEN row_count <> version_rows THEN 'update'
    END AS action
    FROM lineage_index FULL JOIN wanted USING (delta_version, run_id)
)
SELECT
    delta_version, run_id, id AS old_id, action,
    row_count AS old_row_count,
    CASE WHEN action <> 'delete' THEN version_rows END AS new_row_count,
    coalesce(git_sha, version_sha) AS git_sha
FROM compared
WHERE action IS NOT NULL
