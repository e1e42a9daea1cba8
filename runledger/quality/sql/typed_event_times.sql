SELECT
    delta_version, msg_partition, msg_offset, event_time, ingest_time,
    epoch_us(ingest_time) - epoch_us(event_time) AS delay_micros,
    CASE
        WHEN delay_micros IS NULL THEN 'unreadable'
        WHEN delay_micros < 0 THEN 'future'
        WHEN delay_micros > 86400000000 THEN 'late'
        ELSE 'on_time'
    END AS arrival
FROM ${timed_records}
