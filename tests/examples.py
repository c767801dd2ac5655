"""Small inputs and hand-computed expected results shared by the batch and streaming tests."""

from tests.support import (
    Record,
    timestamp_at,
    make_discount,
    movement,
    order,
    make_payment,
)

PAID_ORDER_INPUTS = {
    "profiles": [
        Record("ann", "gold"),
        Record("bob", "gold"),
        Record("cy", "bronze"),
        Record("bob", None, timestamp_at(seconds=500)),
        Record("dee", "gold", timestamp_at(seconds=700)),
        Record("ann", "silver", timestamp_at(seconds=1000)),
    ],
    "discounts": [
        make_discount("gold", 10),
        make_discount("gold", 50, timestamp_at(days=1)),
        make_discount("silver", 5),
    ],
    "orders": [
        order("ann", "paid twice", 1200, timestamp_at(seconds=400)),
        order("ann", "as the profile changes", 1000, timestamp_at(seconds=1000)),
        order("bob", "below its discount", 20, timestamp_at(seconds=400)),
        order("bob", "profile deleted", 80, timestamp_at(seconds=600)),
        order("cy", "no discount", 80, timestamp_at(seconds=600)),
        order("dee", "profile too late", 80, timestamp_at(seconds=600)),
        order("ann", "not paid", 80, timestamp_at(seconds=600)),
    ],
    "payments": [
        make_payment("paid twice", time=timestamp_at(seconds=100)),
        make_payment("paid twice", time=timestamp_at(seconds=700)),
        make_payment("paid twice", time=timestamp_at(seconds=700.001)),
        make_payment("as the profile changes", time=timestamp_at(seconds=1001)),
        make_payment("below its discount", time=timestamp_at(seconds=400)),
        make_payment("profile deleted", time=timestamp_at(seconds=600)),
        make_payment("no discount", time=timestamp_at(seconds=600)),
        make_payment("profile too late", time=timestamp_at(seconds=600)),
        make_payment("not paid", "paid", timestamp_at(seconds=600)),
        make_payment("not paid", "PENDING", timestamp_at(seconds=600)),
    ],
}


def make_paid_order(order_id, user_id, amount, event_time):
    """Return the (key, value, timestamp) tuple for a record in the paid-orders topic."""
    value = f'{{"orderId":"{order_id}","userId":"{user_id}","products":["tea"],"amount":{amount}}}'
    return order_id, value, event_time


PAID_ORDERS = [
    make_paid_order("as the profile changes", "ann", 995.0, timestamp_at(seconds=1001)),
    make_paid_order("below its discount", "bob", -30.0, timestamp_at(seconds=400)),
    make_paid_order("paid twice", "ann", 1150.0, timestamp_at(seconds=400)),
    make_paid_order("paid twice", "ann", 1150.0, timestamp_at(seconds=700)),
]

# Synthetic payload that is deliberately invalid: it has no timestamp.
INVALID_MOVEMENT = Record("a", '{"user":"a","balance":1000}')
MOVEMENTS = [
    movement("a", 10.5),
    movement("b", -2.25),
    movement("a", -0.5),
    INVALID_MOVEMENT,
    movement("a", 5, user="b"),
    movement(None, 99, user="a"),
    movement("A", 6.25e6),
    movement("A", 6.25e6),
]
BALANCES = [("A", "1.25E7"), ("a", "15.0"), ("b", "-2.25")]

LINES = [
    Record(None, line, timestamp_at(seconds=second))
    for second, line in enumerate(
        [
            "John,Red",
            "ann,red",
            "nocomma",
            "JOHN,Blue",
            "ann,BlueG",
            "cy,green,extra",
            "john,",
        ]
    )
]
COLOUR_COUNTS = [("blue", "1"), ("blueg", "1"), ("green", "1"), ("red", "0")]
