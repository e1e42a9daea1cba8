WITH results AS (
    SELECT
        metric, value,
        floor(epoch(event_time) / 3600) * 3600 AS opens,
        coalesce(epoch(broker_time) >= opens + 25 * 3600, true) AS is_late,
        coalesce(epoch(max(broker_time) OVER ()) >= opens + 25 * 3600, true) AS is_closed
    FROM ${checked_messages}
    WHERE is_valid
)
SELECT
    to_timestamp(opens) AS window_start, metric, is_closed,
    count(*) FILTER (NOT is_late) AS records,
    avg(value) FILTER (NOT is_late) AS mean_value,
    min(value) FILTER (NOT is_late) AS min_value,
    max(value) FILTER (NOT is_late) AS max_value,
    count(*) FILTER (is_late) AS late_records
FROM results
GROUP BY opens, metric, is_closed
