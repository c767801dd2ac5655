SELECT DISTINCT order_id, msg_ts, status
FROM valid_payments
WHERE order_id IS NOT NULL
