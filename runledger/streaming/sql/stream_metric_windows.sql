SELECT
    to_timestamp((floor(epoch(event_time) / 900) - back) * 900) AS window_start, metric,
    count(*) AS records, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ${checked_messages})
WHERE is_valid AND event_time IS NOT NULL
GROUP BY window_start, metric
