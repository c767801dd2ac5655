"""Round-trip tests verifying that published records decode to their source rows."""

import json
import math
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Record,
    create_df,
    create_records_df,
    collect_sorted_rows,
    run_sql,
)
from topicworks.plans.bank.corrections import repair_records
from topicworks.plans.bank.publishing import OUTBOX_SCHEMA, publish_movements
from topicworks.plans.bank.queries import publish_bank_records, repaired_movements
from topicworks.plans.orders.queries import publish_orders, rekey_orders


def read_outbox(data_dir, table_name, sequence_col):
    return {
        row[sequence_col]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def is_finite(number):
    return number is not None and math.isfinite(number)


def truncate_to_utc_millis(timestamp):
    return timestamp.replace(tzinfo=UTC) - timedelta(
        microseconds=timestamp.microsecond % 1000
    )


def assert_per_key_ordering(records, sequence_col):
    positions = [(record["msg_partition"], record["msg_offset"]) for record in records]
    assert len(set(positions)) == len(positions)
    positions_by_key = defaultdict(list)
    for record in sorted(records, key=lambda record: record[sequence_col]):
        positions_by_key[record["msg_key"]].append(
            (record["msg_partition"], record["msg_offset"])
        )
    for key_positions in positions_by_key.values():
        assert key_positions == sorted(key_positions)
        assert 0 <= key_positions[0][0] == key_positions[-1][0] < 12


def test_movements_are_published_once_and_round_trip(spark, awkward_data):
    outbox = read_outbox(awkward_data, "bank_outbox", "txn_id")
    records = publish_bank_records(spark, awkward_data).toArrow().to_pylist()

    assert sorted(record["txn_id"] for record in records) == [
        txn_id
        for txn_id, row in outbox.items()
        if row["user_id"] is not None and is_finite(row["balance"])
    ]
    assert_per_key_ordering(records, "txn_id")
    for record in records:
        _, user, balance, timestamp = outbox[record["txn_id"]].values()
        expected_fields = [
            ("user", user),
            ("balance", balance),
            ("timestamp", timestamp.isoformat()),
        ]
        assert list(json.loads(record["msg_value"]).items()) == expected_fields
        assert record["msg_value"].count(" ") == user.count(" ")
        assert (record["msg_key"], record["msg_ts"]) == (
            user,
            truncate_to_utc_millis(timestamp),
        )
        decoded = (
            record["payload_user"],
            record["payload_balance"],
            record["payload_time"],
        )
        assert decoded == (user, balance, timestamp)


def test_orders_are_published_once_and_round_trip(spark, awkward_data):
    outbox = read_outbox(awkward_data, "order_outbox", "entry_id")
    records = publish_orders(spark, awkward_data).toArrow().to_pylist()
    field_to_column = dict(
        orderId="order_id", userId="user_id", products="products", amount="amount"
    )

    assert sorted(record["entry_id"] for record in records) == [
        entry_id
        for entry_id, row in outbox.items()
        if None not in row.values()
        and None not in row["products"]
        and is_finite(row["amount"])
    ]
    for record in records:
        row = outbox[record["entry_id"]]
        expected_fields = [
            (field, row[column]) for field, column in field_to_column.items()
        ]
        assert list(json.loads(record["msg_value"]).items()) == expected_fields
        assert all(record[column] == row[column] for column in field_to_column.values())
        assert record["msg_key"] == row["user_id"]
        assert record["msg_ts"] == truncate_to_utc_millis(row["created_at"])


def test_republishing_appends_only_new_rows_and_quarantines_invalid_rows(spark, output):
    timestamp = datetime(2025, 3, 8)
    initial_entries = [
        (1, "a", 1.0, timestamp),
        (1, "a", 1.0, timestamp),
        (2, None, 1.0, timestamp),
    ]
    all_entries = [
        *initial_entries,
        (0, "a", 2.0, timestamp),
        (3, "a", math.nan, timestamp),
    ]
    for entries, expected_offsets in (
        (initial_entries, [1]),
        (initial_entries, [1]),
        (all_entries, [0, 1]),
    ):
        published_df = publish_movements(
            create_df(spark, OUTBOX_SCHEMA, entries), f"{output}/records"
        )
        assert collect_sorted_rows(published_df, "msg_offset") == list(
            zip(expected_offsets)
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/records-rejected"), "txn_id"
    ) == [(2,), (3,)]


@pytest.mark.usefixtures("at_any_size")
def test_rekeying_orders_preserves_per_key_ordering(spark, awkward_data):
    expected = run_sql(
        awkward_data,
        """SELECT msg_partition AS source_partition, msg_offset AS source_offset,
                  order_id AS msg_key, o.msg_ts, msg_value,
                  row_number() OVER (PARTITION BY order_id ORDER BY ms, msg_partition, msg_offset)
                      AS key_seq
           FROM valid_orders o JOIN order_topic USING (msg_partition, msg_offset)""",
    )
    rekeyed = rekey_orders(spark, awkward_data).toArrow()
    assert collect_sorted_rows(rekeyed, *expected.column_names) == collect_sorted_rows(
        expected
    )
    assert_per_key_ordering(rekeyed.to_pylist(), "key_seq")


def test_only_unambiguous_movements_are_repaired(spark):
    # These malformed payloads are synthetic.
    valid_payload = (
        '{"user":"ann","balance":-1.5,"timestamp":"2025-03-08T10:00:00.000000"}'
    )
    repairable = [
        valid_payload.replace('"', "'"),
        f"[{valid_payload}]",
        valid_payload.replace("-1.5", '"-15e-1"'),
        valid_payload.replace("T10:00:00.000000", " 10:00"),
        valid_payload.replace("T10:00:00.000000", "T12:00+02:00"),
        valid_payload.replace(".000000", "Z"),
    ]
    unrepairable = [
        None,
        valid_payload[:-1],
        f"[{valid_payload},{valid_payload}]",
        f"[{valid_payload.replace('ann', 'bob')}]",
        valid_payload.replace("-1.5", '"1,5"'),
        valid_payload.replace("-1.5", '"1.5d"'),
        valid_payload.replace("-1.5", "NaN"),
        valid_payload.replace("T10:00:00.000000", ""),
        valid_payload.replace("03-08", "02-30"),
    ]
    payloads = [valid_payload, *repairable, *unrepairable]
    records_df = create_records_df(
        spark, *(Record("ann", payload) for payload in payloads)
    )
    assert dict(
        collect_sorted_rows(repair_records(records_df), "original_value", "msg_value")
    ) == dict.fromkeys(repairable, valid_payload)


def test_repair_skips_valid_and_already_repaired_movements(spark, sample_data):
    repaired_df = repaired_movements(spark, sample_data)
    valid_positions = run_sql(
        sample_data, "SELECT msg_partition, msg_offset FROM valid_movements"
    )
    repaired_positions = collect_sorted_rows(repaired_df, "msg_partition", "msg_offset")
    assert repaired_positions and set(repaired_positions).isdisjoint(
        collect_sorted_rows(valid_positions)
    )
    assert repair_records(repaired_df).isEmpty()
