-- Each stored record with its two times as instants, null where unreadable.
SELECT
    *,
    CASE WHEN regexp_full_match("timestamp", ${iso_time_pattern}) THEN try_cast("timestamp" AS TIMESTAMPTZ) END
        AS event_time,
    CASE WHEN regexp_full_match(ingested_at, ${iso_time_pattern}) THEN try_cast(ingested_at AS TIMESTAMPTZ) END
        AS ingest_time
FROM dataset_records
