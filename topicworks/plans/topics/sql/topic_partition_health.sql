SELECT topic, msg_partition, count(*) AS records,
       count(*) FILTER (msg_key IS NULL) AS null_keys,
       count(*) FILTER (msg_value IS NULL) AS null_values,
       count(DISTINCT msg_key) AS distinct_keys,
       max(key_records) AS top_key_records,
       CAST(sum(coalesce(strlen(msg_value), 0)) AS BIGINT) AS value_bytes,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       min(msg_ts) AS min_ts, max(msg_ts) AS max_ts
FROM (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS key_records
    FROM all_records
)
GROUP BY topic, msg_partition
