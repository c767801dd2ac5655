SELECT msg_partition, msg_offset, msg_key, msg_ts, order_id, amount, profile, profile_ts
FROM profiled_orders
