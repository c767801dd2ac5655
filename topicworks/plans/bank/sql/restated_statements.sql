SELECT account, CAST(booked_at AS DATE) AS booking_day, count(*) AS backdated_movements,
       sum(movement) AS adjustment, max(msg_ts) AS final_since
FROM keyed_movements
WHERE CAST(booked_at AS DATE) < utc_day
GROUP BY ALL
