SELECT
    run_id,
    count(*) AS removed_rows,
    any_value(run_rows) - count(*) AS remaining_rows,
    count(DISTINCT cell_name) AS cells,
    min(delta_version) AS first_version,
    max(delta_version) AS last_version,
    (SELECT coalesce(max(delta_version) + 1, 0) FROM dataset_commits) AS retracted_in
FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS run_rows FROM dataset_records)
WHERE tool = 'Quorvane' AND tool_version = '7.4'
GROUP BY run_id
