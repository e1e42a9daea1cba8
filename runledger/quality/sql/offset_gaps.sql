WITH seen AS (
    SELECT msg_partition, msg_offset FROM dataset_records
    UNION SELECT msg_partition, msg_offset FROM dead_letters
    UNION SELECT msg_partition, msg_offset FROM topic_messages
)
SELECT
    msg_partition,
    msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS last_missing,
    last_missing - msg_offset AS missing_count
FROM seen
QUALIFY missing_count > 0
