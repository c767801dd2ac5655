SELECT msg_key AS user_id, msg_value AS profile, msg_offset, msg_ts
FROM last_profile_records
WHERE msg_value IS NOT NULL
