SELECT DISTINCT
    cell_name, metric, event_day,
    count(*) OVER same_day AS records, avg(value) OVER same_day AS day_mean,
    count(*) OVER last_week AS week_records, avg(value) OVER last_week AS week_mean
FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_day FROM ${timed_records})
WHERE event_day IS NOT NULL
WINDOW
    same_day AS (PARTITION BY cell_name, metric, event_day),
    last_week AS (PARTITION BY cell_name, metric ORDER BY event_day RANGE INTERVAL 6 DAYS PRECEDING)
