SELECT *,
       coalesce(sum(credits + debits) OVER (
           by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening,
       sum(credits + debits) OVER by_day AS closing
FROM (
    SELECT account, CAST(booked_at AS DATE) AS booking_day, count(*) AS movements,
           coalesce(sum(movement) FILTER (movement > 0), 0) AS credits,
           coalesce(sum(movement) FILTER (movement < 0), 0) AS debits
    FROM keyed_movements
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY account ORDER BY booking_day)
