"""Payload schemas for the JSON topics."""

from topicworks.functions.json_codec import (
    DATE_TIME,
    NUMBER,
    TEXT,
    TEXT_LIST,
    Field,
    PayloadSchema,
)

# Keyed by user. `amount` is before any discount.
ORDER = PayloadSchema(
    Field("orderId", "order_id", TEXT),
    Field("userId", "user_id", TEXT),
    Field("products", "products", TEXT_LIST),
    Field("amount", "amount", NUMBER),
)

# Keyed by order id. The join key is the record key, not the id in the payload.
PAYMENT = PayloadSchema(
    Field("orderId", "payload_order_id", TEXT),
    Field("status", "status", TEXT),
)

# Keyed by profile. `amount` is a flat discount.
DISCOUNT = PayloadSchema(
    Field("profile", "payload_profile", TEXT),
    Field("amount", "discount", NUMBER),
)

# Keyed by account. Despite its name, `balance` is the signed amount of one movement.
MOVEMENT = PayloadSchema(
    Field("user", "user_id", TEXT),
    Field("balance", "movement", NUMBER),
    Field("timestamp", "booked_at", DATE_TIME),
)
