WITH copies AS (
    SELECT *, min(delta_version) OVER (PARTITION BY msg_partition, msg_offset) AS original_version FROM dataset_records
), pairs AS (
    SELECT delta_version, original_version, count(*) AS replayed_rows, count(DISTINCT run_id) AS runs
    FROM copies WHERE delta_version > original_version GROUP BY ALL
), versions AS (
    SELECT delta_version, list_sort(list([msg_partition, msg_offset])) AS positions FROM dataset_records GROUP BY ALL
)
SELECT pairs.*, len(replay.positions) AS version_rows, replay.positions = original.positions AS is_full_replay
FROM pairs
JOIN versions AS replay ON replay.delta_version = pairs.delta_version
JOIN versions AS original ON original.delta_version = pairs.original_version
