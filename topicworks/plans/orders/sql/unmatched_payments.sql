SELECT p.msg_partition, p.msg_offset, p.order_id AS msg_key, p.msg_ts,
       CASE WHEN p.order_id IS NULL THEN 'null_key'
            WHEN count(o.ms) = 0 THEN 'unknown_order'
            ELSE 'outside_window' END AS reason,
       min(abs(p.ms - o.ms)) AS nearest_gap_ms
FROM paid_reports p LEFT JOIN valid_orders o USING (order_id)
GROUP BY p.msg_partition, p.msg_offset, p.order_id, p.msg_ts
HAVING nearest_gap_ms IS NULL OR nearest_gap_ms > 300000
