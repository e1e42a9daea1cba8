WITH messages AS (
    SELECT git_sha, msg_partition, msg_offset, 0 AS is_rejected FROM dataset_records
    UNION
    SELECT original_record.git_sha, msg_partition, msg_offset, 1 FROM dead_letters
), stamped AS (
    SELECT *, avg(is_rejected) OVER () AS usual FROM messages WHERE git_sha IS NOT NULL
)
SELECT
    git_sha,
    count(*) FILTER (is_rejected = 0) AS accepted, count(*) FILTER (is_rejected = 1) AS rejected,
    avg(is_rejected) AS reject_rate,
    (reject_rate - usual) / nullif(sqrt(usual * (1 - usual) / count(*)), 0) AS z_score
FROM stamped
GROUP BY git_sha, usual
