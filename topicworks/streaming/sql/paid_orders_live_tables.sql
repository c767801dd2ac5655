-- For two deliveries: the first holds all that arrived before the middle of the orders' arrivals.
WITH middle AS (
    SELECT (min(epoch_ms(arrived_ts)) + max(epoch_ms(arrived_ts)) + 1) / 2 AS cut
    FROM arrivals WHERE topic = 'order_topic'
),
clock AS (
    SELECT if(count(DISTINCT topic) = 2, min(newest) - 86400000, -1e18) AS oldest_admitted
    FROM (SELECT topic, max(epoch_ms(msg_ts)) AS newest
          FROM arrivals, middle
          WHERE topic IN ('order_topic', 'payment_topic') AND epoch_ms(arrived_ts) < cut
          GROUP BY topic, msg_partition)
),
admitted AS (
    SELECT o.*, if(epoch_ms(arrived_ts) < cut, cut, 1e18) AS knows_until
    FROM arrived_orders o, middle, clock
    WHERE epoch_ms(arrived_ts) < cut OR ms >= oldest_admitted
),
profiled AS (
    SELECT o.*,
           (SELECT last(p.msg_value ORDER BY p.msg_ts, p.msg_offset, p.msg_partition)
            FROM arrived_profiles p
            WHERE p.msg_key = o.msg_key AND p.msg_ts <= o.msg_ts
              AND epoch_ms(p.arrived_ts) < o.knows_until) AS profile
    FROM admitted o
),
priced AS (
    SELECT o.*,
           (SELECT last(d.discount ORDER BY d.msg_offset, d.msg_partition)
            FROM arrived_discounts d
            WHERE d.profile = o.profile AND epoch_ms(d.arrived_ts) < o.knows_until) AS discount
    FROM profiled o
)
SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset,
       p.msg_partition AS payment_partition, p.msg_offset AS payment_offset,
       o.order_id, o.user_id, o.products, o.amount - o.discount AS amount,
       greatest(o.msg_ts, p.msg_ts) AS paid_ts
FROM priced o JOIN arrived_reports p ON p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000,
     middle, clock
WHERE o.discount IS NOT NULL AND (epoch_ms(p.arrived_ts) < cut OR p.ms >= oldest_admitted)
