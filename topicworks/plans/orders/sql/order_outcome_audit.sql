WITH reported AS (
    SELECT o.msg_partition, o.msg_offset, o.order_id,
           count(p.status) AS reports,
           count(*) FILTER (p.status = 'PAID') AS paid,
           count(*) FILTER (p.status = 'PAID' AND abs(p.ms - o.ms) <= 300000) AS paid_in_time
    FROM valid_orders o LEFT JOIN valid_payments p USING (order_id)
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, v.order_id,
       CASE WHEN v.order_id IS NULL THEN 'invalid'
            WHEN r.msg_key IS NULL THEN 'null_key'
            WHEN o.profile IS NULL THEN 'no_profile'
            WHEN d.discount IS NULL THEN 'no_discount'
            WHEN reports = 0 THEN 'no_payment'
            WHEN paid = 0 THEN 'not_paid'
            WHEN paid_in_time = 0 THEN 'paid_outside_window'
            ELSE 'paid' END AS outcome,
       CASE WHEN outcome = 'paid' THEN paid_in_time ELSE 0 END AS paid_pairs
FROM order_topic r
LEFT JOIN reported v USING (msg_partition, msg_offset)
LEFT JOIN profiled_orders o USING (msg_partition, msg_offset)
LEFT JOIN priced_orders d USING (msg_partition, msg_offset)
