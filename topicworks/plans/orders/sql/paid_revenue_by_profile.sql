WITH kept AS (
    SELECT o.* FROM priced_orders o
    SEMI JOIN paid_reports p ON p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000
    QUALIFY row_number() OVER (
        PARTITION BY o.order_id ORDER BY o.ms DESC, o.msg_partition DESC, o.msg_offset DESC) = 1
)
SELECT utc_day AS order_day, profile, count(*) AS paid_orders, count(DISTINCT msg_key) AS buyers,
       sum(amount) AS gross, sum(discount) AS discount_total, sum(net) AS net,
       count(*) FILTER (amount < discount) AS negative_orders
FROM kept
GROUP BY utc_day, profile
