WITH RECURSIVE links AS (
    SELECT git_sha AS child, unnest(parent_shas) AS parent FROM code_commits
), paths (git_sha, links_back) AS (
    SELECT 'e5b70c4', 0
    UNION
    SELECT child, links_back + 1 FROM paths JOIN links ON parent = git_sha
    WHERE links_back < (SELECT count(*) FROM code_commits)
)
SELECT
    run_id, git_sha, distance,
    count(*) AS records, min(delta_version) AS first_version, max(delta_version) AS last_version
FROM dataset_records JOIN (SELECT git_sha, min(links_back) AS distance FROM paths GROUP BY git_sha) USING (git_sha)
GROUP BY run_id, git_sha, distance
