SELECT
    run_id, git_sha,
    count(*) AS records, min(delta_version) AS first_version, max(delta_version) AS last_version, code_versions
FROM dataset_records
JOIN (SELECT run_id, count(DISTINCT git_sha) AS code_versions FROM dataset_records GROUP BY run_id) USING (run_id)
WHERE git_sha IS NOT NULL AND code_versions > 1
GROUP BY run_id, git_sha, code_versions
