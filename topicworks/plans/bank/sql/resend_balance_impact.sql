WITH marked AS (
    SELECT m.account, m.movement,
           row_number() OVER (PARTITION BY r.msg_key, r.msg_ts, r.msg_value) > 1 AS is_resend
    FROM keyed_movements m JOIN bank_topic r USING (msg_partition, msg_offset)
)
SELECT account,
       count(*) FILTER (is_resend) AS resends,
       sum(movement) FILTER (is_resend) AS resent_amount,
       sum(movement) AS balance,
       sum(movement) FILTER (NOT is_resend) AS balance_without_resends
FROM marked
GROUP BY account
HAVING resends > 0
