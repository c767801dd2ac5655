WITH followed AS (
    SELECT *, lead(msg_ts) OVER (PARTITION BY account ORDER BY seq) AS next_ts FROM keyed_movements
),
below AS (
    SELECT *, seq - row_number() OVER (PARTITION BY account ORDER BY seq) AS run
    FROM followed WHERE balance_after < 0
)
SELECT account,
       row_number() OVER (PARTITION BY account ORDER BY run) AS episode,
       first(msg_ts ORDER BY seq) AS start_ts,
       last(next_ts ORDER BY seq) AS end_ts,
       count(*) AS movements,
       min(balance_after) AS lowest_balance
FROM below
GROUP BY account, run
