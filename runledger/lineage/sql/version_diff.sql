WITH snapshot AS (
    SELECT *, coalesce(delta_version <= (
        SELECT max(delta_version) FROM dataset_commits WHERE committed_at < '2026-04-01 00:00:00+00'
    ), false) AS is_old
    FROM dataset_records
    WHERE delta_version <= (SELECT max(delta_version) FROM dataset_commits)
)
SELECT
    cell_name, metric,
    count(*) FILTER (is_old) AS old_rows,
    count(*) FILTER (NOT is_old) AS added_rows,
    count(DISTINCT run_id) FILTER (NOT is_old) AS added_runs,
    avg(value) FILTER (is_old) AS old_mean,
    avg(value) AS new_mean
FROM snapshot
GROUP BY cell_name, metric
HAVING added_rows > 0
