SELECT msg_partition, msg_offset, msg_key, msg_ts, order_id, user_id, products, amount
FROM valid_orders
WHERE amount > 1000
