SELECT msg_partition, msg_offset, msg_key, order_id, amount, profile
FROM profiled_orders
