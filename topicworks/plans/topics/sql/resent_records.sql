SELECT topic, msg_partition, msg_offset, msg_key,
       first(msg_partition) OVER copies AS original_partition,
       first(msg_offset) OVER copies AS original_offset,
       row_number() OVER copies AS copy_number
FROM all_records
WINDOW copies AS (PARTITION BY topic, msg_key, msg_value, msg_ts ORDER BY msg_offset, msg_partition)
QUALIFY copy_number > 1
