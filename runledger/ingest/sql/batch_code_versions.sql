SELECT
    batch_start AS window_start, git_sha,
    count(*) AS records,
    count(DISTINCT run_id) AS runs,
    git_sha IS NOT NULL AND row_number() OVER (PARTITION BY batch_start ORDER BY git_sha NULLS LAST) = 1 AS is_recorded
FROM ${checked_messages}
WHERE is_valid
GROUP BY batch_start, git_sha
