WITH kept AS (
    SELECT o.* FROM valid_orders o
    SEMI JOIN paid_reports p ON p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000
    WHERE o.msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY o.order_id ORDER BY o.ms DESC, o.msg_partition DESC, o.msg_offset DESC) = 1
),
sold AS (
    SELECT utc_day AS order_day, product, count(*) AS units, count(DISTINCT msg_key) AS buyers
    FROM (SELECT utc_day, msg_key, unnest(products) AS product FROM kept)
    GROUP BY ALL
)
SELECT order_day,
       CAST(row_number() OVER (PARTITION BY order_day ORDER BY units DESC, product) AS INTEGER)
           AS product_rank,
       product, units, buyers
FROM sold
QUALIFY product_rank <= 10
