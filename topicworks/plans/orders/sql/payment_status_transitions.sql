WITH followed AS (
    SELECT *, lag(status) OVER in_time_order AS from_status, lag(ms) OVER in_time_order AS from_ms
    FROM valid_payments WHERE order_id IS NOT NULL
    WINDOW in_time_order AS (PARTITION BY order_id ORDER BY msg_ts, msg_partition, msg_offset)
)
SELECT from_status, status AS to_status, count(*) AS moves, count(DISTINCT order_id) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       avg(ms - from_ms) / 1000 AS mean_gap_seconds
FROM followed
WHERE from_status IS NOT NULL
GROUP BY from_status, status
