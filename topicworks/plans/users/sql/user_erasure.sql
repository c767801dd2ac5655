WITH erased AS (
    SELECT msg_key FROM last_profile_records WHERE msg_value IS NULL
),
their_orders AS (
    SELECT * FROM valid_orders WHERE msg_key IN (FROM erased) OR user_id IN (FROM erased)
),
removed AS (
    SELECT topic, msg_partition, msg_offset FROM all_records
    WHERE topic IN ('profile_topic', 'bank_topic', 'order_topic') AND msg_key IN (FROM erased)
    UNION SELECT 'bank_topic', msg_partition, msg_offset FROM valid_movements
    WHERE user_id IN (FROM erased)
    UNION SELECT 'order_topic', msg_partition, msg_offset FROM their_orders
    UNION SELECT topic, msg_partition, msg_offset FROM checked_records
    WHERE topic = 'payment_topic'
      AND (msg_key IN (SELECT order_id FROM their_orders)
           OR is_valid AND (doc ->> 'orderId') IN (SELECT order_id FROM their_orders))
    UNION SELECT 'colour_topic', msg_partition, msg_offset FROM colour_choices
    WHERE user_id IN (SELECT lower(msg_key) FROM erased)
)
SELECT topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value
FROM all_records ANTI JOIN removed USING (topic, msg_partition, msg_offset)
WHERE topic <> 'discount_topic'
