SELECT topic, msg_partition, msg_offset, utc_day AS record_day, msg_ts, msg_key, msg_value
FROM timed_records
WHERE topic IN ('order_topic', 'payment_topic')
