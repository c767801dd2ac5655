WITH versions AS (
    SELECT *, lag(amount) OVER in_time_order AS old_amount,
           lag(products) OVER in_time_order AS old_products
    FROM valid_orders
    WINDOW in_time_order AS (PARTITION BY order_id ORDER BY msg_ts, msg_partition, msg_offset)
)
SELECT msg_partition, msg_offset, msg_ts, order_id, amount, amount - old_amount AS amount_change,
       list_sort(list_distinct([p FOR p IN products IF NOT list_contains(old_products, p)]))
           AS products_added,
       list_sort(list_distinct([p FOR p IN old_products IF NOT list_contains(products, p)]))
           AS products_removed
FROM versions
WHERE amount <> old_amount OR products <> old_products
