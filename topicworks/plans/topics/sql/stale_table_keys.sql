SELECT topic, msg_key,
       last(msg_value ORDER BY msg_offset, msg_partition) AS table_value,
       last(msg_value ORDER BY ms, msg_offset, msg_partition) AS newest_value,
       max(ms) - last(ms ORDER BY msg_offset, msg_partition) AS behind_ms
FROM timed_records
WHERE topic IN ('profile_topic', 'discount_topic') AND msg_key IS NOT NULL
GROUP BY topic, msg_key
HAVING table_value IS DISTINCT FROM newest_value
