WITH gaps AS (
    SELECT *, epoch_us(broker_time) - epoch_us(lag(broker_time) OVER (PARTITION BY run_id ORDER BY broker_time)) AS gap
    FROM ${checked_messages}
    WHERE run_id <> ''
), sessions AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY run_id ORDER BY broker_time) AS session FROM gaps
)
SELECT
    run_id, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    count(*) AS messages, count(*) FILTER (NOT is_valid) AS rejected
FROM sessions
GROUP BY run_id, session
