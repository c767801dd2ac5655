SELECT * FROM (
    SELECT o.msg_partition, o.msg_offset, o.order_id, o.amount, o.profile,
           (SELECT last(c.discount ORDER BY c.msg_ts, c.msg_offset, c.msg_partition)
            FROM discount_changes c
            WHERE c.profile = o.profile AND c.msg_ts <= o.msg_ts) AS discount_then,
           d.discount AS discount_now
    FROM profiled_orders o LEFT JOIN live_discounts d USING (profile)
)
WHERE discount_then IS DISTINCT FROM discount_now
