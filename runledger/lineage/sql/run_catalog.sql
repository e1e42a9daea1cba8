WITH messages AS (
    SELECT run_id, msg_partition, msg_offset, cell_name, delta_version FROM dataset_records
    UNION ALL
    SELECT original_record.run_id, msg_partition, msg_offset, NULL, NULL FROM dead_letters
)
SELECT
    run_id,
    count(DISTINCT (msg_partition, msg_offset)) FILTER (delta_version IS NOT NULL) AS stored_messages,
    count(DISTINCT (msg_partition, msg_offset)) FILTER (delta_version IS NULL) AS rejected_messages,
    count(DISTINCT cell_name) AS cells,
    count(DISTINCT delta_version) AS versions,
    min(delta_version) AS first_version,
    max(delta_version) AS last_version,
    CASE WHEN rejected_messages = 0 THEN 'complete' WHEN stored_messages = 0 THEN 'rejected' ELSE 'partial' END
        AS status
FROM messages
WHERE run_id <> ''
GROUP BY run_id
