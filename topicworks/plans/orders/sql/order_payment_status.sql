SELECT order_id, versions, user_id, amount, coalesce(reports, 0) AS reports, status, status_ts,
       first_paid_ts
FROM (
    SELECT order_id, count(*) AS versions,
           last(user_id ORDER BY msg_ts, msg_partition, msg_offset) AS user_id,
           last(amount ORDER BY msg_ts, msg_partition, msg_offset) AS amount
    FROM valid_orders GROUP BY order_id
)
LEFT JOIN (
    SELECT order_id, count(*) AS reports,
           last(status ORDER BY msg_ts, msg_partition, msg_offset) AS status,
           max(msg_ts) AS status_ts,
           min(msg_ts) FILTER (status = 'PAID') AS first_paid_ts
    FROM valid_payments GROUP BY order_id
) USING (order_id)
