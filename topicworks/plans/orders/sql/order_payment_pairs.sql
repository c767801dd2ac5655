SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset,
       p.msg_partition AS payment_partition, p.msg_offset AS payment_offset,
       o.order_id, o.amount, p.status, p.ms - o.ms AS delay_ms,
       greatest(o.msg_ts, p.msg_ts) AS joined_ts
FROM valid_orders o
JOIN valid_payments p ON p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000
