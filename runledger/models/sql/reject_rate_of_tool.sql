-- For each unread message, its label and the plain reject rate of its tool, which the model has to match.
WITH examples AS (
    SELECT tool, coalesce(isnan(value) OR abs(value) >= 100, true)::INTEGER AS label
    FROM (
        SELECT tool, value FROM dataset_records
        UNION ALL
        SELECT original_record.tool, original_record.value
        FROM (SELECT DISTINCT msg_partition, msg_offset, original_record FROM dead_letters)
    )
)
SELECT
    msg_partition, msg_offset,
    coalesce(isnan(value) OR abs(value) >= 100, true)::INTEGER AS label,
    coalesce(rate, (SELECT avg(label) FROM examples)) AS baseline
FROM ${parsed_messages} AS message
ANTI JOIN dataset_records USING (msg_partition, msg_offset)
ANTI JOIN dead_letters USING (msg_partition, msg_offset)
LEFT JOIN (SELECT tool, avg(label) AS rate FROM examples GROUP BY tool) AS rates
    ON rates.tool IS NOT DISTINCT FROM message.tool
