WITH RECURSIVE links AS (
    SELECT account AS name, user_id AS other FROM keyed_movements
    UNION SELECT user_id, account FROM keyed_movements
),
reachable AS (
    SELECT name, name AS other FROM links
    UNION SELECT r.name, l.other FROM reachable r JOIN links l ON l.name = r.other
),
members AS (SELECT name AS account, min(other) AS group_id FROM reachable GROUP BY name),
balances AS (SELECT account, sum(movement) AS balance FROM keyed_movements GROUP BY account)
SELECT account, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(balance) OVER (PARTITION BY group_id) AS group_balance
FROM members LEFT JOIN balances USING (account)
