WITH stepped AS (
    SELECT *, lead(msg_offset) OVER in_partition - msg_offset AS step FROM all_records
    WINDOW in_partition AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS records, count(*) FILTER (step > 1) AS gaps,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       coalesce(max(step) - 1, 0) AS longest_gap
FROM stepped
GROUP BY topic, msg_partition
