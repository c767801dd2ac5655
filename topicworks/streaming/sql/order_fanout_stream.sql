SELECT branch, msg_partition, count(*) AS records, CAST(sum(units) AS BIGINT) AS product_units
FROM (
    SELECT 'expensive' AS branch, msg_partition, len(products) AS units
    FROM valid_orders WHERE amount > 1000
    UNION ALL
    SELECT 'lists', msg_partition, len(products) FROM valid_orders
    UNION ALL
    SELECT 'products', msg_partition, 1
    FROM (SELECT msg_partition, unnest(products) FROM valid_orders)
)
GROUP BY branch, msg_partition
