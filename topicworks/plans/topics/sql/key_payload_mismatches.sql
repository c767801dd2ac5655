SELECT *, trim(lower(msg_key), ' ') = trim(lower(payload_id), ' ') AS spelling_only
FROM (
    SELECT topic, msg_partition, msg_offset, msg_key,
           CASE topic WHEN 'bank_topic' THEN doc ->> 'user'
                      WHEN 'order_topic' THEN doc ->> 'userId'
                      WHEN 'payment_topic' THEN doc ->> 'orderId'
                      ELSE doc ->> 'profile' END AS payload_id
    FROM checked_records WHERE is_valid
)
WHERE msg_key <> payload_id
