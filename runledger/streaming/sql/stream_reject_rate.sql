SELECT
    to_timestamp(floor(epoch(broker_time) / 300) * 300) AS window_start, tool,
    count(*) AS messages,
    count(*) FILTER (NOT is_valid) AS rejected,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
    messages >= 20 AND rejected * 10 > messages AS is_alert
FROM ${checked_messages}
GROUP BY window_start, tool
