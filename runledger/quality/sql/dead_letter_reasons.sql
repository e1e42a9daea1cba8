WITH reasons AS (
    SELECT *, unnest(list_distinct([
        CASE WHEN piece LIKE 'value %' AND piece LIKE '% out of expected range' THEN 'value out of range' ELSE piece END
        FOR piece IN string_split(error, ', ') IF piece <> ''
    ])) AS reason
    FROM dead_letters
)
SELECT
    left(failed_at, 10) AS failed_day, reason,
    count(*) AS letters,
    count(DISTINCT (msg_partition, msg_offset)) AS messages,
    count(DISTINCT nullif(original_record.run_id, '')) AS runs
FROM reasons
GROUP BY failed_day, reason
