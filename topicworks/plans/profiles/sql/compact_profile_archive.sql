SELECT msg_partition, msg_offset, msg_ts, msg_key, msg_value FROM last_profile_records
UNION
SELECT msg_partition, msg_offset, msg_ts, msg_key, msg_value
FROM profile_topic
WHERE msg_key IS NOT NULL
  AND epoch_ms(msg_ts) >= (SELECT max(epoch_ms(msg_ts)) FROM profile_topic) - 7 * 86400000
