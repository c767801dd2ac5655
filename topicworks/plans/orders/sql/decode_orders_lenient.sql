SELECT r.msg_partition, r.msg_offset, r.msg_key, r.msg_ts, o.order_id IS NOT NULL AS is_valid,
       o.order_id, o.user_id, o.products, o.amount
FROM order_topic r LEFT JOIN valid_orders o USING (msg_partition, msg_offset)
