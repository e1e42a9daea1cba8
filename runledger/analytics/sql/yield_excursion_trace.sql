SELECT
    run_id, tool, tool_version, git_sha,
    count(*) AS tested,
    count(*) FILTER (NOT passes) AS failed,
    sum(p) AS expected_failed,
    (failed - expected_failed) / sqrt(sum(p * (1 - p))) AS z_score,
    min(delta_version) FILTER (NOT passes) AS first_version,
    max(delta_version) FILTER (NOT passes) AS last_version
FROM (SELECT *, avg((NOT passes)::INTEGER) OVER (PARTITION BY cell_name, metric) AS p FROM ${tested_records})
GROUP BY run_id, tool, tool_version, git_sha
HAVING sum(p * (1 - p)) > 0 AND failed >= 3 AND z_score > 3
