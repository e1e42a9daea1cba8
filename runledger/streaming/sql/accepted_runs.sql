SELECT run_id, count(*) AS run_rows, min(git_sha) AS run_git_sha
FROM ${checked_messages}
WHERE is_valid
GROUP BY run_id
