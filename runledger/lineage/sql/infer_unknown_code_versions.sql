WITH stamped AS (
    SELECT *, coalesce(git_sha, '') NOT IN ('', 'unknown') AS is_known FROM ${timed_records}
), runs AS (
    SELECT run_id, min(ingest_time) AS started_at FROM stamped GROUP BY run_id HAVING NOT bool_or(is_known)
), sightings AS (
    SELECT ingest_time, min(git_sha) AS git_sha FROM stamped WHERE is_known GROUP BY ingest_time
)
SELECT run_id, started_at, git_sha AS inferred_git_sha, epoch_us(started_at) - epoch_us(ingest_time) AS gap_micros
FROM runs ASOF LEFT JOIN sightings ON started_at >= ingest_time
