SELECT msg_partition, msg_offset, delta, user_id, changed AS colour,
       CAST(sum(delta) OVER (
           PARTITION BY changed ORDER BY msg_ts, msg_partition, msg_offset, delta
       ) AS BIGINT) AS users
FROM (
    SELECT *, 1 AS delta, colour AS changed FROM colour_moves
    UNION ALL
    SELECT *, -1, previous_colour FROM colour_moves WHERE previous_colour IS NOT NULL
)
