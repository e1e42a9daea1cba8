WITH days AS (
    SELECT
        (committed_at AT TIME ZONE 'UTC')::DATE AS commit_day,
        count(*) AS records,
        list_sort(list(epoch_us(committed_at) - epoch_us(ingest_time))) AS latencies
    FROM ${timed_records} JOIN dataset_commits USING (delta_version)
    WHERE ingest_time IS NOT NULL
    GROUP BY commit_day
)
SELECT
    commit_day, records,
    latencies[ceil(50 * records / 100)::BIGINT] AS p50_micros,
    latencies[ceil(95 * records / 100)::BIGINT] AS p95_micros,
    latencies[ceil(99 * records / 100)::BIGINT] AS p99_micros,
    latencies[records] AS max_micros,
    len([latency FOR latency IN latencies IF latency > 30000000]) AS slow_records
FROM days
