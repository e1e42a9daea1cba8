WITH splits AS (
    SELECT
        cell_name, metric, event_time AS change_time,
        count(*) OVER earlier AS before_rows, count(*) OVER later AS after_rows,
        avg(value) OVER earlier AS before_mean, avg(value) OVER later AS after_mean,
        1 - (before_rows * var_pop(value) OVER earlier + after_rows * var_pop(value) OVER later)
            / (count(*) OVER series * var_pop(value) OVER series) AS explained_share,
        run_id, tool, tool_version, git_sha
    FROM ${timed_records}
    WHERE metric <> '' AND event_time IS NOT NULL
    WINDOW
        series AS (PARTITION BY cell_name, metric),
        in_time AS (PARTITION BY cell_name, metric ORDER BY event_time, delta_version, msg_partition, msg_offset),
        earlier AS (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (in_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY least(before_rows, after_rows) >= 10
        AND event_time > lag(event_time) OVER in_time
        AND min(value) OVER series < max(value) OVER series
)
SELECT * FROM (
    SELECT * FROM splits QUALIFY explained_share >= max(explained_share) OVER (PARTITION BY cell_name, metric) - 1e-9
)
QUALIFY change_time = min(change_time) OVER (PARTITION BY cell_name, metric)
