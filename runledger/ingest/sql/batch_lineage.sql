WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_start) - 1 AS batch_id FROM ${checked_messages}
), runs AS (
    SELECT batch_id, run_id, count(*) AS run_row_count, min(git_sha) AS run_git_sha
    FROM numbered WHERE is_valid GROUP BY batch_id, run_id
)
SELECT
    batch_id, run_id,
    dense_rank() OVER (ORDER BY batch_id) - 1 AS delta_version,
    (sum(run_row_count) OVER batch)::BIGINT AS row_count,
    coalesce(min(run_git_sha) OVER batch, 'unknown') AS git_sha,
    run_row_count, run_git_sha
FROM runs
WINDOW batch AS (PARTITION BY batch_id)
