WITH lags AS (
    SELECT topic, msg_partition, msg_offset,
           max(ms) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - ms AS lateness
    FROM timed_records
),
placed AS (
    SELECT * FROM valid_orders JOIN lags USING (msg_partition, msg_offset)
    WHERE topic = 'order_topic'
),
settled AS (
    SELECT * FROM paid_reports JOIN lags USING (msg_partition, msg_offset)
    WHERE topic = 'payment_topic'
),
pairs AS (
    SELECT greatest(o.lateness, p.lateness) AS lateness
    FROM placed o JOIN settled p ON p.order_id = o.order_id AND abs(p.ms - o.ms) <= 300000
)
SELECT grace_seconds,
       (SELECT count(*) FROM pairs WHERE lateness <= grace_seconds * 1000) AS kept_pairs,
       (SELECT count(*) FROM pairs WHERE lateness > grace_seconds * 1000) AS lost_pairs
FROM (VALUES (0), (300), (3600), (21600), (86400), (604800)) graces (grace_seconds)
