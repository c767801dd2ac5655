SELECT user_id,
       max(colour) FILTER (replaced_on IS NULL) AS colour,
       max(msg_ts) AS chosen_ts,
       count(*) AS choices
FROM colour_moves
GROUP BY user_id
