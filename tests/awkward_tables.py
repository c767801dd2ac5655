"""Generate small edge-case tables. All data, including the malformed payloads, is synthetic.

One hot key holds a third of each topic. Timestamps tie and fall on window boundaries, records are
duplicated or arrive up to two days late, keys span multiple partitions, and offsets exceed 2^31.
"""

import json
import math
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import Record, timestamp_at, create_records_table

# Exclusive upper bound on how far a record lags the latest event time in its topic.
MAX_OUT_OF_ORDERNESS = timedelta(days=3)

USERS = ["hub"] * 6 + [
    "ann",
    "Ann",
    " ann",
    "bob",
    "cy",
    "żółć森",
    'q"\\',
    "",
    "7",
    "dee",
    None,
]
ORDER_IDS = ["busy"] * 20 + [""] + [f"o{i}" for i in range(40)]
PRODUCTS = ["tea", "tea", "jam", "jam", "Tea", "cup", "cup", 'pan 12"', "ñ😀", ""]
PROFILES = [
    "gold",
    "gold",
    "gold",
    "silver",
    "silver",
    "GOLD",
    "",
    "unlisted",
    "gone",
    None,
]
STATUSES = ["PAID"] * 5 + ["paid", "PAID ", "PENDING", "REFUNDED", "CANCELLED"]
COLOURS = [
    "red",
    "red",
    "Red",
    "blue",
    "BlueG",
    "blueg",
    "Écru",
    " red",
    "red\n",
    "",
    ",",
    "a,b",
]
GAPS_MS = [
    0,
    0,
    1,
    -1,
    30_000,
    300_000,
    -300_000,
    300_001,
    -300_001,
    1_800_000,
    1_800_001,
]
DELAYS_HOURS = [0] * 12 + [0.01, 1, 24, 48]
INVALID_FIELD_VALUES = [None, True, "12.5", 12.5, ["a", None], {}, "2025-02-30T10:00"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "7",
    '{"a":NaN}',
    "{'user':'ann'}",
    '{"user":"an',
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    random = Random(seed)
    orders = _topic(random, 260, _random_order)
    tables = {
        "bank_topic": create_records_table(_topic(random, 260, _random_movement)),
        "order_topic": create_records_table(orders),
        "payment_topic": create_records_table(
            _topic(random, 300, lambda r: _random_payment(r, r.choice(orders)))
        ),
        "profile_topic": create_records_table(_topic(random, 120, _random_profile)),
        "discount_topic": create_records_table(_discounts(random)),
        "colour_topic": create_records_table(_topic(random, 200, _random_line)),
        "bank_outbox": _generate_bank_outbox(random),
        "order_outbox": _generate_order_outbox(random),
    }
    for entity in ("order", "payment", "profile", "discount"):
        tables[f"{entity}_arrivals"] = _arrivals(random, tables[f"{entity}_topic"])
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _topic(
    random: Random, count: int, record_factory: Callable[[Random], Record]
) -> list[Record]:
    """Generate records and duplicates in arrival order. Offsets often repeat across partitions."""
    records = [record_factory(random) for _ in range(count)]
    records += random.choices(records, k=count // 10) + [records[0]] * 20
    records.sort(
        key=lambda record: record.msg_ts + timedelta(hours=random.choice(DELAYS_HOURS))
    )
    return [
        record._replace(
            msg_partition=i % 2 * random.choice([1, 11]),
            msg_offset=2**31 - 99 + i // 2 * 3,
        )
        for i, record in enumerate(records)
    ]


def _arrivals(random: Random, records: pa.Table) -> pa.Table:
    """Generate arrival times that may tie, precede event time, break offset order or be missing."""
    sampled = records.filter([random.random() < 0.9 for _ in range(len(records))])
    delays = [timedelta(hours=hours) for hours in (-1, 99, *DELAYS_HOURS)]
    arrival_times = [
        event_time + random.choice(delays)
        for event_time in sampled["msg_ts"].to_pylist()
    ]
    return sampled.select(["msg_partition", "msg_offset"]).append_column(
        "arrived_ts", [arrival_times]
    )


def _random_timestamp(random: Random) -> datetime:
    return timestamp_at(
        hours=random.randrange(40) * 12, milliseconds=random.choice(GAPS_MS)
    )


def _random_amount(random: Random) -> float:
    """Return a multiple of 0.25, so sums (including zero balances) are exact in any order."""
    return random.choice([0, 10, -10, random.randrange(-200, 200) / 4])


def _random_json_payload(random: Random, **fields: object) -> str | None:
    """Return a JSON payload with varied formatting that is valid about 80% of the time."""
    variant = random.randrange(16)
    field_name = random.choice(list(fields))
    if variant == 0:
        return random.choice(MALFORMED_PAYLOADS)
    if variant == 1:
        del fields[field_name]
    elif variant == 2:
        fields[field_name] = random.choice(INVALID_FIELD_VALUES)
    elif variant == 3:
        fields = {"extra": {field_name: 1}, **dict(reversed(fields.items()))}
    return json.dumps(
        fields, ensure_ascii=variant % 2 == 0, indent=1 if variant == 4 else None
    )


def _random_movement(random: Random) -> Record:
    account = random.choice(USERS)
    event_time = _random_timestamp(random)
    payload_user = {"ann": "bob", "bob": "cy", "dee": "eve"}.get(account, account or "")
    txn_time = (event_time - timedelta(days=random.choice([0, 0, 0, 2]))).replace(
        tzinfo=None
    )
    txn_time_iso = txn_time.isoformat(
        timespec=random.choice(["minutes", "seconds", "microseconds"])
    )
    value = _random_json_payload(
        random,
        user=payload_user,
        balance=_random_amount(random),
        timestamp=txn_time_iso,
    )
    return Record(account, value, event_time)


def _random_order(random: Random) -> Record:
    user = random.choice(USERS)
    value = _random_json_payload(
        random,
        orderId=random.choice(ORDER_IDS),
        userId=random.choice([user or "", "ann"]),
        products=random.choices(PRODUCTS, k=random.randrange(6)),
        amount=random.choice([1000, 1000.25, _random_amount(random)]),
    )
    return Record(user, value, _random_timestamp(random))


def _random_payment(random: Random, order: Record) -> Record:
    matching_ids = [
        order_id for order_id in ORDER_IDS if f'"{order_id}"' in (order.msg_value or "")
    ]
    key = random.choice(
        matching_ids[:1] * 9 + [None, "stray", random.choice(ORDER_IDS)]
    )
    value = _random_json_payload(
        random, orderId=key or "", status=random.choice(STATUSES)
    )
    if value and random.random() < 0.1:
        value = value.replace("PAID", "P\\u0041ID")
    return Record(
        key, value, order.msg_ts + timedelta(milliseconds=random.choice(GAPS_MS))
    )


def _random_profile(random: Random) -> Record:
    return Record(
        random.choice(USERS), random.choice(PROFILES), _random_timestamp(random)
    )


def _discounts(random: Random) -> list[Record]:
    def make_update(random: Random) -> Record:
        value = _random_json_payload(
            random, profile="gold", amount=_random_amount(random)
        )
        return Record(
            random.choice(["gold", "silver", "", "gone", None]),
            value,
            _random_timestamp(random),
        )

    # The records with the highest offsets have the oldest timestamps.
    final_updates = [
        Record("gold", '{"profile":"silver","amount":12.5}'),
        Record("silver", '{"profile":"silver","amount":-2}'),
        Record("gone", '{"profile":"gone","amount":"5"}'),
    ]
    final_records = [
        record._replace(msg_offset=2**32 + i) for i, record in enumerate(final_updates)
    ]
    return _topic(random, 40, make_update) + final_records


def _random_line(random: Random) -> Record:
    line = f"{random.choice(USERS)},{random.choice(COLOURS)}"
    value = random.choice([line] * 12 + [None, "", "no comma", ",,x"])
    return Record(
        random.choice([None, None, "ignored"]), value, _random_timestamp(random)
    )


def _build_table_with_duplicates(
    random: Random, rows: list[dict], **column_types: pa.DataType
) -> pa.Table:
    return pa.Table.from_pylist(
        rows + random.choices(rows, k=40), pa.schema(column_types)
    )


def _generate_bank_outbox(random: Random) -> pa.Table:
    rows = [
        {
            "txn_id": txn_id,
            "user_id": random.choice(USERS),
            "balance": random.choice(
                [None, math.nan, -math.inf, 0.1, 1.25e7, -3.0, 1e-7, 25.0]
            ),
            "txn_time": (
                _random_timestamp(random) + timedelta(microseconds=999)
            ).replace(tzinfo=None),
        }
        for txn_id in range(-12, 60)
    ]
    column_types = {"balance": pa.float32(), "txn_time": pa.timestamp("us")}
    return _build_table_with_duplicates(
        random, rows, txn_id=pa.int64(), user_id=pa.string(), **column_types
    )


def _generate_order_outbox(random: Random) -> pa.Table:
    rows = [
        {
            "entry_id": entry_id,
            "order_id": random.choice([None, *ORDER_IDS[15:25]]),
            "user_id": random.choice(USERS),
            "products": random.choice(
                [None, ["tea", None], [None], [], [""], PRODUCTS, ["a\tb"]]
            ),
            "amount": random.choice(
                [None, math.inf, math.nan, 0.1, 1e21, -3.0, 0.0, 2.5]
            ),
            "created_at": _random_timestamp(random) + timedelta(microseconds=999),
        }
        for entry_id in range(80)
    ]
    return _build_table_with_duplicates(
        random,
        rows,
        entry_id=pa.int64(),
        order_id=pa.string(),
        user_id=pa.string(),
        products=pa.list_(pa.string()),
        amount=pa.float64(),
        created_at=pa.timestamp("us", "UTC"),
    )
