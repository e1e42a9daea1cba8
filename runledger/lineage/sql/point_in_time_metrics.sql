WITH commits AS (
    SELECT delta_version, date_trunc('month', committed_at AT TIME ZONE 'UTC')::DATE AS month_start FROM dataset_commits
), months AS (
    SELECT DISTINCT month_start, max(delta_version) OVER (ORDER BY month_start) AS as_of_version FROM commits
)
SELECT
    month_start, metric, as_of_version,
    count(*) AS records, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM months JOIN dataset_records ON delta_version <= as_of_version
GROUP BY month_start, metric, as_of_version
