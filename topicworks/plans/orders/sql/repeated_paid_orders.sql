SELECT order_id, count(*) AS paid_pairs,
       count(DISTINCT (order_partition, order_offset)) AS order_records,
       count(DISTINCT (payment_partition, payment_offset)) AS payment_records,
       sum(amount) AS published_amount,
       last(amount ORDER BY order_ts, order_partition, order_offset) AS single_amount
FROM paid_pairs
GROUP BY order_id
HAVING count(*) > 1
