SELECT *,
       CASE WHEN old_profile IS NULL THEN 'inserted'
            WHEN new_profile IS NULL THEN 'deleted'
            WHEN old_profile = new_profile THEN 'unchanged'
            ELSE 'updated' END AS change_kind
FROM (
    SELECT msg_key AS user_id,
           last(msg_value ORDER BY msg_offset, msg_partition)
               FILTER (utc_day < DATE '2025-03-17') AS old_profile,
           last(msg_value ORDER BY msg_offset, msg_partition) AS new_profile
    FROM timed_records
    WHERE topic = 'profile_topic' AND msg_key IS NOT NULL
    GROUP BY msg_key
)
WHERE old_profile IS NOT NULL OR new_profile IS NOT NULL
