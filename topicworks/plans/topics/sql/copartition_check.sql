WITH placed AS (
    SELECT msg_key, msg_partition, topic = 'order_topic' AS is_order,
           bool_or(topic = 'profile_topic') OVER (PARTITION BY msg_key, msg_partition) AS profiled
    FROM all_records
    WHERE topic IN ('order_topic', 'profile_topic') AND msg_key IS NOT NULL
)
SELECT msg_key,
       coalesce(list_sort(list(DISTINCT msg_partition) FILTER (is_order)), []) AS order_partitions,
       coalesce(list_sort(list(DISTINCT msg_partition) FILTER (NOT is_order)), [])
           AS profile_partitions,
       count(*) FILTER (is_order) AS order_records,
       count(*) FILTER (is_order AND NOT profiled) AS stray_orders
FROM placed
GROUP BY msg_key
HAVING count(DISTINCT msg_partition) > 1
