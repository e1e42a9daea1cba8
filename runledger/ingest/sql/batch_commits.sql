WITH batches AS (
    SELECT
        batch_start AS window_start,
        count(*) AS total_rows,
        count(*) FILTER (is_valid) AS good_rows,
        min(git_sha) FILTER (is_valid) AS smallest_sha
    FROM ${checked_messages}
    GROUP BY batch_start
)
SELECT
    row_number() OVER (ORDER BY window_start) - 1 AS batch_id,
    window_start, total_rows, good_rows,
    total_rows - good_rows AS bad_rows,
    CASE WHEN good_rows > 0 THEN row_number() OVER (PARTITION BY good_rows > 0 ORDER BY window_start) - 1 END
        AS delta_version,
    CASE WHEN good_rows > 0 THEN coalesce(smallest_sha, 'unknown') END AS git_sha
FROM batches
