SELECT profile, payload_profile, discount, msg_ts
FROM live_discounts
