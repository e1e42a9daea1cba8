SELECT
    git_sha,
    authored_at IS NOT NULL AS in_history,
    authored_at,
    count(run_id) AS records,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT delta_version) AS versions,
    min(delta_version) AS first_version,
    max(delta_version) AS last_version
FROM (SELECT * REPLACE (coalesce(nullif(git_sha, ''), 'unknown') AS git_sha) FROM dataset_records)
FULL JOIN code_commits USING (git_sha)
GROUP BY ALL
