SELECT topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN doc IS NULL THEN 'not_object'
            WHEN 'NULL' IN [coalesce(json_type(doc, '$.' || f), 'NULL') FOR f IN fields]
                THEN 'missing_field'
            WHEN NOT is_valid THEN 'bad_field'
            ELSE 'null_key' END AS reason
FROM checked_records
WHERE msg_key IS NULL OR (NOT is_valid AND NOT (topic = 'discount_topic' AND msg_value IS NULL))
