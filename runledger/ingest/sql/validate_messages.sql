SELECT
    msg_partition, msg_offset, is_valid,
    len(errors)::INTEGER AS error_count,
    coalesce(array_to_string(errors, ', '), '') AS error
FROM ${checked_messages}
