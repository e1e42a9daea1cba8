SELECT
    delta_version, committed_at, operation,
    (SELECT count(*) FROM dataset_records AS r WHERE r.delta_version = c.delta_version) AS rows_added,
    (SELECT count(DISTINCT run_id) FROM dataset_records AS r WHERE r.delta_version = c.delta_version) AS runs_added,
    (SELECT count(*) FROM dataset_records AS r WHERE r.delta_version <= c.delta_version) AS total_rows,
    delta_version = max(delta_version) OVER () AS is_latest
FROM dataset_commits AS c
