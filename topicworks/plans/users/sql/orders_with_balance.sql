WITH instants AS (
    SELECT DISTINCT account, msg_ts,
           count(*) OVER so_far AS movements, sum(movement) OVER so_far AS balance
    FROM keyed_movements
    WINDOW so_far AS (PARTITION BY account ORDER BY msg_ts)
)
SELECT o.msg_partition, o.msg_offset, o.msg_key, o.order_id, o.amount,
       coalesce(i.movements, 0) AS movements, coalesce(i.balance, 0) AS balance_then
FROM valid_orders o
ASOF LEFT JOIN instants i ON i.account = o.msg_key AND i.msg_ts <= o.msg_ts
WHERE o.msg_key IS NOT NULL
