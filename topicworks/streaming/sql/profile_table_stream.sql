SELECT msg_key AS user_id, msg_value AS profile, msg_offset
FROM last_profile_records
WHERE msg_value IS NOT NULL
