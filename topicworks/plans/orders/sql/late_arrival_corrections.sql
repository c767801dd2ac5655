WITH past_grace AS (
    SELECT topic, msg_partition, msg_offset
    FROM arrivals
    QUALIFY epoch_ms(msg_ts) + 86400000 < max(epoch_ms(msg_ts)) OVER (
        PARTITION BY topic, msg_partition ORDER BY arrived_ts, msg_offset)
),
profiled AS (
    SELECT o.*,
           (SELECT last(p.msg_value ORDER BY p.msg_ts, p.msg_offset, p.msg_partition)
            FROM arrived_profiles p
            WHERE p.msg_key = o.msg_key AND p.msg_ts <= o.msg_ts
              AND p.arrived_ts <= o.arrived_ts) AS known_profile,
           (SELECT last(p.msg_value ORDER BY p.msg_ts, p.msg_offset, p.msg_partition)
            FROM arrived_profiles p
            WHERE p.msg_key = o.msg_key AND p.msg_ts <= o.msg_ts) AS true_profile
    FROM arrived_orders o
),
priced AS (
    SELECT o.*,
           amount - (SELECT last(d.discount ORDER BY d.msg_offset, d.msg_partition)
                     FROM arrived_discounts d
                     WHERE d.profile = o.known_profile AND d.arrived_ts <= o.arrived_ts) AS known,
           amount - (SELECT last(d.discount ORDER BY d.msg_offset, d.msg_partition)
                     FROM arrived_discounts d
                     WHERE d.profile = o.true_profile AND d.msg_ts <= o.msg_ts) AS due
    FROM profiled o
),
pairs AS (
    SELECT o.msg_partition AS order_partition, o.msg_offset AS order_offset,
           p.msg_partition AS payment_partition, p.msg_offset AS payment_offset, o.order_id,
           CASE WHEN lo.topic IS NULL AND lp.topic IS NULL THEN o.known END AS published_amount,
           o.due AS correct_amount
    FROM priced o
    JOIN arrived_reports p ON p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000
    LEFT JOIN past_grace lo ON lo.topic = o.topic
         AND lo.msg_partition = o.msg_partition AND lo.msg_offset = o.msg_offset
    LEFT JOIN past_grace lp ON lp.topic = p.topic
         AND lp.msg_partition = p.msg_partition AND lp.msg_offset = p.msg_offset
)
SELECT *,
       CASE WHEN published_amount IS NULL THEN 'add'
            WHEN correct_amount IS NULL THEN 'withdraw'
            ELSE 'reprice' END AS correction
FROM pairs
WHERE published_amount IS DISTINCT FROM correct_amount
