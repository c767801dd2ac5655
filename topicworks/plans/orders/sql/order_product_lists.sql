SELECT msg_partition, msg_offset, msg_key, msg_ts, products
FROM valid_orders
