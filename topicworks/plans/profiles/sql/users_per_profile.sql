SELECT msg_value AS profile,
       (SELECT count(*) FROM last_profile_records l WHERE l.msg_value = p.msg_value) AS users,
       count(DISTINCT msg_key) AS users_ever
FROM profile_topic p
WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
GROUP BY msg_value
