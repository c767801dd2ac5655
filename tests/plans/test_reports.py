"""Tests for audits and reports using small inputs with hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from tests import examples
from tests.support import (
    START,
    Record,
    timestamp_at,
    movement,
    order,
    make_payment,
    create_records_table,
    collect_sorted_rows,
)
from topicworks.plans.bank import queries as bank
from topicworks.plans.orders import queries as orders
from topicworks.plans.topics import queries as topics
from topicworks.streaming.queries import INPUT_TABLES

SHOP_INPUTS = examples.PAID_ORDER_INPUTS


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on a data directory containing only the given records."""

    def run_query(query, *query_args, **records_by_input):
        for input_name, table_name in INPUT_TABLES.items():
            pq.write_table(
                create_records_table(records_by_input.get(input_name, ())),
                tmp_path / f"{table_name}.parquet",
            )
        return query(spark, str(tmp_path), *query_args)

    return run_query


def test_order_audit_reports_first_failed_check(report):
    audit_df = report(orders.order_outcome_audit, **SHOP_INPUTS)
    assert collect_sorted_rows(audit_df, "order_id", "outcome", "paid_pairs") == [
        ("as the profile changes", "paid", 1),
        ("below its discount", "paid", 1),
        ("no discount", "no_discount", 0),
        ("not paid", "not_paid", 0),
        ("paid twice", "paid", 2),
        ("profile deleted", "no_profile", 0),
        ("profile too late", "no_profile", 0),
    ]


def test_unmatched_payments_are_classified_by_reason(report):
    inputs = SHOP_INPUTS | {
        "payments": [
            *SHOP_INPUTS["payments"],
            make_payment(None),
            make_payment("never placed"),
        ]
    }
    assert collect_sorted_rows(
        report(orders.unmatched_payments, **inputs), "reason", "nearest_gap_ms"
    ) == [
        ("null_key", None),
        ("outside_window", 300_001),
        ("unknown_order", None),
    ]


def test_duplicate_payment_doubles_published_amount(report):
    duplicate_rows = collect_sorted_rows(
        report(orders.repeated_paid_orders, **SHOP_INPUTS)
    )
    assert duplicate_rows == [("paid twice", 2, 1, 2, 2300.0, 1150.0)]


def test_only_published_orders_with_final_refund_are_reversed(report):
    payment_updates = [
        make_payment("paid twice", "REFUNDED", timestamp_at(days=1)),
        make_payment("not paid", "CANCELLED", timestamp_at(days=1)),
        make_payment("below its discount", "REFUNDED", timestamp_at(days=1)),
        make_payment("below its discount", "PAID", timestamp_at(days=2)),
    ]
    reversed_df = report(
        orders.reversed_paid_orders,
        **SHOP_INPUTS | {"payments": SHOP_INPUTS["payments"] + payment_updates},
    )
    assert collect_sorted_rows(reversed_df, "order_id", "amount", "reversed_ts") == [
        ("paid twice", 1150.0, timestamp_at(days=1))
    ]


def test_pairs_with_lag_within_grace_period_are_retained(report):
    order_records = [order("a", "old"), order("a", "new", time=timestamp_at(hours=1))]
    payments = [
        make_payment("new", time=timestamp_at(hours=1)),
        make_payment("old"),
        make_payment("old", partition=1),
    ]
    sizing_df = report(
        orders.grace_period_sizing,
        (3599, 3600),
        orders=order_records,
        payments=payments,
    )
    assert collect_sorted_rows(sizing_df) == [(3599, 2, 1), (3600, 3, 0)]


def test_order_amendments_ignore_duplicates(report):
    original_order = order("a", "o", 10, products=["tea", "jam"])
    order_records = [
        order("a", "o", 12.5, timestamp_at(hours=1), ["cup", "tea"]),
        original_order,
        original_order,
    ]
    amendments_df = report(orders.order_amendments, orders=order_records)
    assert collect_sorted_rows(
        amendments_df,
        "msg_offset",
        "amount_change",
        "products_added",
        "products_removed",
    ) == [(0, 2.5, ["cup"], ["jam"])]


def test_status_transitions_follow_event_time_per_order(report):
    final_statuses = {"a": "PAID", "b": "PAID", "c": "PAID", "d": "FAILED"}
    payments = [
        make_payment(order_id, status, timestamp_at(minutes=1))
        for order_id, status in final_statuses.items()
    ]
    payments += [make_payment(order_id, "PENDING") for order_id in final_statuses]
    transitions_df = report(orders.payment_status_transitions, payments=payments)
    assert collect_sorted_rows(
        transitions_df, "from_status", "to_status", "orders", "share"
    ) == [
        ("PENDING", "FAILED", 1, 0.25),
        ("PENDING", "PAID", 3, 0.75),
    ]


def test_repeated_movements_are_duplicates_only_when_timestamps_match(report):
    movements = [movement("a", 5)] * 3 + [
        movement("a", 5, timestamp_at(seconds=1)),
        movement("b", 1),
    ]
    assert collect_sorted_rows(
        report(bank.resend_balance_impact, movements=movements)
    ) == [("a", 2, 10.0, 20.0, 10.0)]


def test_late_arriving_movements_restate_daily_statement(report):
    send_time_by_amount = {
        1: timestamp_at(hours=23),
        2: timestamp_at(days=1),
        -8: timestamp_at(days=3),
    }
    movements = [
        movement("a", amount)._replace(msg_ts=timestamp)
        for amount, timestamp in send_time_by_amount.items()
    ]
    restated_rows = collect_sorted_rows(
        report(bank.restated_statements, movements=movements)
    )
    assert restated_rows == [("a", START.date(), 2, -6.0, timestamp_at(days=3))]


def test_replay_starts_at_first_offset_on_or_after_each_day(report):
    records = [Record(None, None, timestamp_at(days=day)) for day in (0, 2, 1, 0, 2)]
    offsets_df = report(topics.replay_offsets, lines=records)
    daily_offsets = collect_sorted_rows(
        offsets_df, "record_day", "start_offset", "last_offset"
    )
    assert [offsets for _, *offsets in daily_offsets] == [[0, 3], [1, 2], [1, 4]]


def test_offset_gaps_are_counted_per_partition(report):
    positions = [(0, 7), (0, 8), (0, 10), (0, 15), (1, 99)]
    records = [Record(None, None, START, *position) for position in positions]
    gaps_df = report(topics.offset_gaps, lines=records).drop("topic")
    assert collect_sorted_rows(gaps_df) == [(0, 4, 2, 5, 4), (1, 1, 0, 0, 0)]


def test_key_is_stale_only_if_late_record_has_different_value(report):
    latest_records = [
        Record("revived", None, timestamp_at(seconds=2)),
        Record("same", "gold", timestamp_at(seconds=2)),
    ]
    out_of_order_records = [Record("revived", "gold"), Record("same", "gold")]
    stale_rows = collect_sorted_rows(
        report(topics.stale_table_keys, profiles=latest_records + out_of_order_records)
    )
    assert stale_rows == [("profile_topic", "revived", "gold", None, 2000)]
