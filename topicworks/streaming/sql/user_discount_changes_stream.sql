WITH instants AS (
    SELECT msg_key AS user_id, arrived_ts AS changed_at FROM arrived_profiles
    UNION
    SELECT p.msg_key, d.arrived_ts
    FROM arrived_profiles p JOIN arrived_discounts d ON d.profile = p.msg_value
),
profiled AS (
    SELECT i.*,
           (SELECT last(p.msg_value ORDER BY p.msg_offset, p.msg_partition)
            FROM arrived_profiles p
            WHERE p.msg_key = i.user_id AND p.arrived_ts <= i.changed_at) AS profile
    FROM instants i
),
priced AS (
    SELECT i.*,
           (SELECT last(d.discount ORDER BY d.msg_offset, d.msg_partition)
            FROM arrived_discounts d
            WHERE d.profile = i.profile AND d.arrived_ts <= i.changed_at) AS new_discount
    FROM profiled i
)
SELECT user_id, changed_at, profile,
       lag(new_discount) OVER (PARTITION BY user_id ORDER BY changed_at) AS old_discount,
       new_discount
FROM priced
QUALIFY old_discount IS DISTINCT FROM new_discount
