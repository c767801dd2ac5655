SELECT msg_partition,
       count(*) AS records,
       count(*) FILTER (NOT is_valid) AS invalid_records,
       first_bad_offset,
       count(*) FILTER (first_bad_offset IS NULL OR msg_offset < first_bad_offset)
           AS records_before,
       max('Failed to decode: ' || coalesce(msg_value, 'null'))
           FILTER (msg_offset = first_bad_offset) AS message
FROM (
    SELECT *,
           min(msg_offset) FILTER (NOT is_valid) OVER (PARTITION BY msg_partition)
               AS first_bad_offset
    FROM checked_records WHERE topic = 'bank_topic'
)
GROUP BY msg_partition, first_bad_offset
