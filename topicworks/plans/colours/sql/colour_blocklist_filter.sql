SELECT msg_partition, msg_offset, msg_ts, user_id, colour
FROM colour_choices
WHERE as_written NOT IN ('BlueG', 'AnotherValue')
