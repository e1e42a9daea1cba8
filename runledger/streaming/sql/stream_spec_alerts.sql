SELECT
    msg_partition, msg_offset, cell_name, metric, value,
    CASE WHEN value < lower_limit THEN 'low' ELSE 'high' END AS side,
    CASE WHEN value < lower_limit THEN lower_limit ELSE upper_limit END AS broken_limit,
    run_id, tool, tool_version, git_sha
FROM ${checked_messages} JOIN spec_limits USING (cell_name, metric)
WHERE is_valid AND (value < lower_limit OR value > upper_limit)
