SELECT account, to_timestamp(floor(ms / 3600000) * 3600) AS hour_start, count(*) AS movements,
       coalesce(sum(movement) FILTER (movement > 0), 0) AS credits,
       coalesce(sum(movement) FILTER (movement < 0), 0) AS debits
FROM keyed_movements
GROUP BY ALL
