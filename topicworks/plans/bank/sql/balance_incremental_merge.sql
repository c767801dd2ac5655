SELECT account,
       sum(movement) FILTER (NOT is_new) AS balance_before,
       sum(movement) AS balance,
       count(*) AS movements,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (SELECT *, utc_day >= DATE '2025-03-24' AS is_new FROM keyed_movements)
GROUP BY account
