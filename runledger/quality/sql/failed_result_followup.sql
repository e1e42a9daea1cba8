WITH results AS (
    SELECT * FROM ${timed_records}
    WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cell_name, metric, tool, event_time ORDER BY delta_version, msg_partition, msg_offset
    ) = 1
),
failures AS (
    WITH dataset_records AS (
        SELECT msg_partition, msg_offset, unnest(arg_max(original_record, failed_at))
        FROM dead_letters
        GROUP BY msg_partition, msg_offset
    )
    SELECT * FROM ${timed_records}
    WHERE cell_name <> '' AND metric <> '' AND tool <> '' AND event_time IS NOT NULL
        AND (value IS NULL OR isnan(value) OR abs(value) >= 100)
)
SELECT
    f.msg_partition, f.msg_offset, f.cell_name, f.metric, f.tool, f.run_id,
    r.run_id AS next_run_id, r.delta_version AS next_version, r.value AS next_value,
    epoch_us(r.event_time) - epoch_us(f.event_time) AS wait_micros
FROM failures f
ASOF LEFT JOIN results r
    ON f.cell_name = r.cell_name AND f.metric = r.metric AND f.tool = r.tool AND f.event_time < r.event_time
