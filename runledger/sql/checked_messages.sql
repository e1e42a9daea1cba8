-- Each parsed message with its errors, its verdict, its simulation time and its 15-second batch.
SELECT
    *,
    list_filter([
        CASE WHEN coalesce(cell_name, '') = '' THEN 'missing cell_name' END,
        CASE WHEN coalesce(run_id, '') = '' THEN 'missing run_id' END,
        CASE WHEN value IS NULL THEN 'missing value' END,
        CASE WHEN isnan(value) OR abs(value) >= 100 THEN 'value ' || value::VARCHAR || ' out of expected range' END
    ], lambda error: error IS NOT NULL) AS errors,
    len(errors) = 0 AS is_valid,
    CASE WHEN regexp_full_match("timestamp", ${iso_time_pattern}) THEN try_cast("timestamp" AS TIMESTAMPTZ) END
        AS event_time,
    to_timestamp(floor(epoch(broker_time) / 15) * 15) AS batch_start
FROM ${parsed_messages}
