SELECT user_id, profile, colour, balance, coalesce(order_records, 0) AS order_records, order_amount
FROM (
    SELECT msg_key AS user_id, msg_value AS profile
    FROM last_profile_records WHERE msg_value IS NOT NULL
)
FULL JOIN (SELECT user_id, colour FROM colour_moves WHERE replaced_on IS NULL) USING (user_id)
FULL JOIN (
    SELECT account AS user_id, sum(movement) AS balance FROM keyed_movements GROUP BY account
) USING (user_id)
FULL JOIN (
    SELECT msg_key AS user_id, count(*) AS order_records, sum(amount) AS order_amount
    FROM valid_orders WHERE msg_key IS NOT NULL GROUP BY msg_key
) USING (user_id)
