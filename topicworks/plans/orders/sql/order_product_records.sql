SELECT msg_partition, msg_offset, CAST(unnest(range(len(products))) AS INTEGER) AS product_index,
       msg_key, msg_ts, unnest(products) AS product
FROM valid_orders
