SELECT msg_partition, msg_offset, msg_key, order_id, user_id, products, profile, discount,
       net AS amount
FROM priced_orders
