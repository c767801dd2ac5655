"""Test batch job outputs and the idempotency of reruns."""

import os
from datetime import date
from pathlib import Path

from tests import examples
from tests.support import (
    Record,
    timestamp_at,
    get_ordered_values_by_key,
    make_discount,
    create_df,
    movement,
    order,
    make_payment,
    collect_sorted_rows,
)
from topicworks.plans.bank.activity import estimate_accounts_between
from topicworks.plans.bank.jobs import (
    backfill_balances,
    build_activity_sketches,
    build_balance_changelog,
    load_movements,
    merge_balances,
)
from topicworks.plans.colours.jobs import backfill_colour_counts, build_colour_changelog
from topicworks.plans.orders.jobs import backfill_paid_orders
from topicworks.plans.profiles.jobs import compact_changelog, merge_profiles
from topicworks.plans.topics.jobs import collect_dead_letters
from topicworks.plans.users.erasure import erase_users
from topicworks.sources.topics import read_topic


def read_published_records(spark, location, *extra_cols):
    records_df = read_topic(spark, location)
    get_ordered_values_by_key(records_df)
    return collect_sorted_rows(records_df, "msg_key", "msg_value", *extra_cols)


def test_paid_orders_backfill_is_idempotent(spark, topic, output):
    records_by_topic = examples.PAID_ORDER_INPUTS
    inputs = {
        name: topic(name, *records).location
        for name, records in records_by_topic.items()
    }
    for _ in range(2):
        backfill_paid_orders(spark, **inputs, output=output)
        assert (
            read_published_records(spark, f"{output}/paid-orders", "msg_ts")
            == examples.PAID_ORDERS
        )


def test_backfill_publishes_balances_as_text_and_quarantines_invalid_records(
    spark, topic, output
):
    movements = topic("movements", *examples.MOVEMENTS)
    for _ in range(2):
        backfill_balances(spark, movements=movements.location, output=output)
        assert (
            read_published_records(spark, f"{output}/aggregated-balances")
            == examples.BALANCES
        )
        assert read_published_records(spark, f"{output}/quarantine") == [
            examples.INVALID_MOVEMENT[:2]
        ]


def test_balance_changelog_contains_every_update_in_offset_order(spark, topic, output):
    movements = topic("movements", *examples.MOVEMENTS)
    changelog_df = build_balance_changelog(
        spark, movements=movements.location, output=output
    )
    assert get_ordered_values_by_key(changelog_df)["a"] == ["10.5", "10.0", "15.0"]


def test_backfill_counts_colours_from_parsed_lines(spark, topic, output):
    lines_path = topic("lines", *examples.LINES).location
    backfill_colour_counts(spark, lines=lines_path, output=output)
    assert (
        read_published_records(spark, f"{output}/colour-counts")
        == examples.COLOUR_COUNTS
    )
    assert read_published_records(spark, f"{output}/colours-by-user")[-2:] == [
        ("john", "blue"),
        ("john", "red"),
    ]

    backfill_colour_counts(
        spark, lines=lines_path, output=output, blocklist=["blueg", "green"]
    )
    assert read_published_records(spark, f"{output}/colour-counts") == [
        ("blue", "1"),
        ("red", "1"),
    ]


def test_colour_changelog_retracts_counts_to_zero(spark, topic, output):
    lines_path = topic("lines", *examples.LINES).location
    changelog_df = build_colour_changelog(spark, lines=lines_path, output=output)
    assert get_ordered_values_by_key(changelog_df)["red"] == ["1", "2", "1", "0"]


def test_load_stores_or_quarantines_each_record_exactly_once(spark, topic, output):
    movements = topic("movements", movement("a", 1), examples.INVALID_MOVEMENT)
    load_movements(spark, movements=movements.location, output=output)
    movements.send(movement("a", 1), movement(None, 2, timestamp_at(days=1)))
    for _ in range(2):
        loaded_df = load_movements(spark, movements=movements.location, output=output)
        assert collect_sorted_rows(loaded_df, "msg_offset") == [(0,), (2,), (3,)]
        assert collect_sorted_rows(
            read_topic(spark, f"{output}/quarantine"), "msg_offset"
        ) == [(1,)]
    partition_dirs = {
        path.name for path in Path(output, "movements").glob("*/booking_day=*")
    }
    assert partition_dirs == {"booking_day=2025-03-08", "booking_day=2025-03-09"}


def test_merge_balances_is_idempotent_per_batch(spark, topic, output):
    first_batch = topic("first", movement("a", 5), movement("b", 1))
    second_batch = topic(
        "second", movement("a", 2), movement("a", -2), movement("c", 3)
    )
    merge_balances(spark, movements=first_batch.location, table=output, batch_id=1)
    for _ in range(2):
        assert collect_sorted_rows(
            merge_balances(
                spark, movements=second_batch.location, table=output, batch_id=2
            )
        ) == [
            ("a", 5.0, 5.0, 3, "updated"),
            ("b", 1.0, 1.0, 1, "unchanged"),
            ("c", None, 3.0, 1, "inserted"),
        ]


def test_stale_records_do_not_overwrite_stored_values_or_tombstones(
    spark, topic, output
):
    def write_batch(name, start_offset, **profiles):
        records = [
            Record(*pair, msg_offset=offset)
            for offset, pair in enumerate(profiles.items(), start_offset)
        ]
        return topic(name, *records).location

    merge_profiles(
        spark,
        profiles=write_batch("new", 10, a="gold", b=None),
        table=output,
        batch_id=0,
    )
    stale_batch_path = write_batch("stale", 0, a=None, b="gold", c="gold")
    assert collect_sorted_rows(
        merge_profiles(spark, profiles=stale_batch_path, table=output, batch_id=1)
    ) == [
        ("a", "gold", "gold", "unchanged"),
        ("c", None, "gold", "inserted"),
    ]


def test_compaction_preserves_source_and_is_idempotent(spark, topic, output):
    changelog = topic(
        "profiles",
        Record("a", "superseded"),
        Record("a", None),
        Record("b", "on the horizon", timestamp_at(days=3)),
        Record("b", "last", timestamp_at(days=1)),
        Record(None, "newest", timestamp_at(days=10)),
    )
    compacted_df = compact_changelog(spark, changelog=changelog.location, output=output)
    recompacted_df = compact_changelog(
        spark, changelog=f"{output}/compacted", output=f"{output}/again"
    )
    assert (
        collect_sorted_rows(compacted_df, "msg_offset")
        == collect_sorted_rows(recompacted_df, "msg_offset")
        == [(1,), (2,), (3,)]
    )
    assert os.listdir(changelog.location) == ["000000.parquet"]


def test_dead_letters_are_collected_once_and_partitioned_by_topic(spark, topic, output):
    inputs = {
        "movements": topic(
            "movements", movement("a", 1), examples.INVALID_MOVEMENT
        ).location,
        "orders": topic(
            "orders", order(None, "o1"), order("a", "o2", amount="5")
        ).location,
        "payments": topic("payments", make_payment("o1"), Record("o1", None)).location,
        "discounts": topic(
            "discounts", make_discount("gold", 1), Record("gold", None)
        ).location,
    }
    for _ in range(2):
        assert collect_sorted_rows(
            collect_dead_letters(spark, **inputs, output=output), "topic", "reason"
        ) == [
            ("bank_topic", "missing_field"),
            ("order_topic", "bad_field"),
            ("order_topic", "null_key"),
            ("payment_topic", "null_value"),
        ]
    assert len(list(Path(output).glob("dead-letters/*/topic=*"))) == 3


def test_daily_sketches_estimate_distinct_accounts_for_any_date_range(
    spark, topic, output
):
    account_days = [("a", 0), ("", 0), ("a", 1), ("b", 1), ("c", 5)]
    movements = topic(
        "movements",
        *(
            movement(account, 1, timestamp_at(days=day))
            for account, day in account_days
        ),
    )
    sketches_df = build_activity_sketches(
        spark, movements=movements.location, output=output
    )
    assert (
        estimate_accounts_between(sketches_df, date(2025, 3, 8), date(2025, 3, 9)) == 3
    )
    assert (
        estimate_accounts_between(sketches_df, date(2025, 3, 10), date(2025, 3, 12))
        == 0
    )


def test_erasure_cascades_from_orders_to_payments_and_is_idempotent(
    spark, topic, output
):
    records_by_topic = {
        "profiles": [Record("Ann", "gold"), Record("ann", "gold")],
        "movements": [
            movement("shared", 1, user="Ann"),
            Record(None, '{"user":"Ann"}'),
        ],
        "orders": [order("Ann", "erased"), order("bob", "kept"), Record("Ann", None)],
        "payments": [make_payment("erased"), make_payment("kept")],
        "lines": [Record(None, "ANN,red"), Record(None, "ann,")],
    }
    create_df(spark, "user_id string", [("Ann",), ("Ann",), (None,)]).write.parquet(
        f"{output}/users"
    )
    inputs = {
        name: topic(name, *records).location
        for name, records in records_by_topic.items()
    }
    tables = [
        "profile_topic",
        "bank_topic",
        "order_topic",
        "payment_topic",
        "colour_topic",
    ]
    for output_dir in (f"{output}/once", f"{output}/twice"):
        retained_df = erase_users(
            spark, users=f"{output}/users", **inputs, output=output_dir
        )
        assert collect_sorted_rows(retained_df, "topic", "msg_offset") == [
            (table, 1) for table in sorted(tables)
        ]
        inputs = {
            name: f"{output_dir}/{table}"
            for name, table in zip(records_by_topic, tables)
        }
