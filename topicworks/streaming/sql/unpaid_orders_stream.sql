SELECT o.msg_partition, o.msg_offset, o.order_id, o.user_id, o.amount,
       o.msg_ts + INTERVAL 5 MINUTE AS deadline_ts
FROM valid_orders o
ANTI JOIN paid_reports p ON p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000
