WITH in_time AS (
    SELECT topic, msg_partition, msg_offset FROM timed_records
    QUALIFY max(ms) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - ms <= 86400000
)
SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset,
       p.msg_partition AS payment_partition, p.msg_offset AS payment_offset,
       o.order_id, p.status, greatest(o.msg_ts, p.msg_ts) AS joined_ts
FROM valid_orders o
JOIN valid_payments p ON p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000
WHERE ('order_topic', o.msg_partition, o.msg_offset) IN (SELECT * FROM in_time)
  AND ('payment_topic', p.msg_partition, p.msg_offset) IN (SELECT * FROM in_time)
