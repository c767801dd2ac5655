-- Without the winner's partition and offset, which the publisher is free to choose.
SELECT order_id, count(*) OVER (PARTITION BY order_id) AS records,
       user_id, products, amount, paid_ts
FROM paid_pairs
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_ts DESC, order_partition DESC, order_offset DESC, paid_ts DESC) = 1
