SELECT * EXCLUDE (order_ts)
FROM paid_pairs
