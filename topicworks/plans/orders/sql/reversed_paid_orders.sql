WITH published AS (
    SELECT * FROM paid_pairs
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY order_ts DESC, order_partition DESC, order_offset DESC) = 1
),
last_reports AS (
    SELECT * FROM valid_payments
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT order_id, order_ts, user_id, amount, status, msg_ts AS reversed_ts
FROM published JOIN last_reports USING (order_id)
WHERE status IN ('REFUNDED', 'CANCELLED')
