WITH letters AS (
    SELECT msg_partition, msg_offset, original_record.cell_name, original_record.run_id, original_record.value
    FROM dead_letters
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY failed_at DESC) = 1
), judged AS (
    SELECT *, CASE
        WHEN EXISTS (
            SELECT 1 FROM dataset_records AS r WHERE r.msg_partition = l.msg_partition AND r.msg_offset = l.msg_offset
        ) THEN 'already_stored'
        WHEN cell_name <> '' AND run_id <> '' AND NOT isnan(value) AND abs(value) < 1000 THEN 'recovered'
        ELSE 'still_invalid'
    END AS outcome
    FROM letters AS l
)
SELECT
    *,
    CASE WHEN outcome = 'recovered' THEN (SELECT coalesce(max(delta_version) + 1, 0) FROM dataset_commits) END
        AS delta_version
FROM judged
