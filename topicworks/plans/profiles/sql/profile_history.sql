WITH turns AS (
    SELECT * FROM profile_instants
    QUALIFY msg_value IS DISTINCT FROM lag(msg_value) OVER (PARTITION BY msg_key ORDER BY msg_ts)
)
SELECT msg_key AS user_id, msg_ts AS valid_from,
       lead(msg_ts) OVER (PARTITION BY msg_key ORDER BY msg_ts) AS valid_to,
       msg_value AS profile
FROM turns
QUALIFY msg_value IS NOT NULL
