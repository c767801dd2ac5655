SELECT msg_partition, msg_offset, msg_ts, account, user_id, movement, booked_at,
       CAST(booked_at AS DATE) AS booking_day
FROM valid_movements
