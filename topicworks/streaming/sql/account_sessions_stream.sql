WITH paused AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY account ORDER BY ms) AS pause FROM keyed_movements
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY account ORDER BY ms) AS number
    FROM paused
)
SELECT account, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS movements,
       sum(movement) AS net
FROM numbered
GROUP BY account, number
