WITH baskets AS (
    SELECT order_id, last(products ORDER BY msg_ts, msg_partition, msg_offset) AS products
    FROM valid_orders GROUP BY order_id
),
items AS (
    SELECT *, (SELECT count(*) FROM baskets) AS n, count(*) OVER (PARTITION BY product) AS own
    FROM (SELECT DISTINCT order_id, unnest(products) AS product FROM baskets)
    QUALIFY own >= 5 AND own * 500 >= n
),
found AS (
    SELECT [a.product, b.product] AS products, a.n, (a.own / a.n) * (b.own / a.n) AS expected
    FROM items a JOIN items b ON b.order_id = a.order_id AND b.product > a.product
    UNION ALL
    SELECT [a.product, b.product, c.product], a.n, (a.own / a.n) * (b.own / a.n) * (c.own / a.n)
    FROM items a
    JOIN items b ON b.order_id = a.order_id AND b.product > a.product
    JOIN items c ON c.order_id = a.order_id AND c.product > b.product
)
SELECT products, CAST(len(products) AS INTEGER) AS set_size, count(*) AS baskets,
       count(*) / n AS support, count(*) / n / expected AS lift
FROM found
GROUP BY products, n, expected
HAVING count(*) >= 5 AND count(*) * 500 >= n
