SELECT msg_partition, msg_offset, run_id, CASE WHEN is_valid THEN 'dataset' ELSE 'dead_letters' END AS destination
FROM ${checked_messages} AS message
ANTI JOIN dataset_records USING (msg_partition, msg_offset)
ANTI JOIN dead_letters USING (msg_partition, msg_offset)
WHERE NOT EXISTS (
    SELECT 1 FROM checkpoint_offsets AS done
    WHERE done.is_committed AND done.msg_partition = message.msg_partition AND done.until_offset > message.msg_offset
)
