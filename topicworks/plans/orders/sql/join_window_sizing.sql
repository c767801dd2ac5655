WITH candidates AS (
    SELECT o.msg_partition, o.msg_offset, p.ms - o.ms AS delay
    FROM valid_orders o JOIN paid_reports p USING (order_id)
)
SELECT window_seconds, count(delay) AS pairs,
       count(DISTINCT (msg_partition, msg_offset)) FILTER (delay IS NOT NULL) AS matched_orders,
       count(*) FILTER (delay < 0) AS early_pairs,
       (SELECT count(*) FROM valid_orders) AS all_orders
FROM (VALUES (30), (60), (300), (900), (3600), (86400)) windows (window_seconds)
LEFT JOIN candidates ON abs(delay) <= window_seconds * 1000
GROUP BY window_seconds
