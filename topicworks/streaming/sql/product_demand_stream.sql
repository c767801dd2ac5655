SELECT to_timestamp((floor(ms / 900000) - steps_back) * 900) AS period_start, product,
       count(*) AS units, count(DISTINCT (msg_partition, msg_offset)) AS order_records
FROM (
    SELECT *, unnest(range(4)) AS steps_back
    FROM (SELECT msg_partition, msg_offset, ms, unnest(products) AS product FROM valid_orders)
)
GROUP BY ALL
