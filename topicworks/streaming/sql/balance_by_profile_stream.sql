SELECT p.msg_value AS profile, count(DISTINCT m.account) AS accounts,
       sum(m.movement) AS total_balance
FROM valid_movements m JOIN last_profile_records p ON p.msg_key = m.account
WHERE p.msg_value IS NOT NULL
GROUP BY ALL
