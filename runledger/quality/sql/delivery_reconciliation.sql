WITH arrivals AS (
    SELECT msg_partition, msg_offset, true AS is_stored FROM dataset_records
    UNION ALL
    SELECT msg_partition, msg_offset, false FROM dead_letters
)
SELECT
    batch_id, ranges.msg_partition,
    greatest(until_offset - from_offset, 0) AS expected,
    count(DISTINCT msg_offset) FILTER (is_stored) AS stored,
    count(DISTINCT msg_offset) FILTER (NOT is_stored) AS rejected,
    expected - count(DISTINCT msg_offset) AS lost,
    count(*) FILTER (is_stored) - stored AS extra_copies
FROM checkpoint_offsets AS ranges
LEFT JOIN arrivals
    ON arrivals.msg_partition = ranges.msg_partition AND msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY batch_id, ranges.msg_partition, from_offset, until_offset
