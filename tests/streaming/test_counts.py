"""Tests that streaming counts, totals and discounts reflect updates and deletes."""

import pytest

from tests import examples
from tests.streaming.faults import crash_after_every_write
from tests.support import (
    Record,
    timestamp_at,
    get_ordered_values_by_key,
    make_discount,
    collect_sorted_rows,
)
from topicworks.operators.tables import changelog_to_table
from topicworks.sources.topics import read_topic
from topicworks.streaming.colours import stream_colour_counts
from topicworks.streaming.holdings import balance_by_profile, stream_balance_by_profile
from topicworks.streaming.profiles import stream_discount_changes, stream_profile_counts


def test_new_colour_retracts_previous_colour_unless_stale(
    spark, topic, output, progress
):
    lines = topic("lines")

    def send_and_get_counts(*records):
        lines.send(*records)
        locations = {"lines": lines.location, "output": output, "progress": progress}
        stream_colour_counts(spark, **locations).catch_up()
        counts_df = changelog_to_table(read_topic(spark, f"{output}/colour-counts"))
        return collect_sorted_rows(counts_df, "msg_key", "msg_value")

    assert send_and_get_counts(*examples.LINES[:3]) == [("red", "2")]
    assert send_and_get_counts(*examples.LINES[3:]) == examples.COLOUR_COUNTS
    stale_record = Record(None, "john,teal", timestamp_at(days=-9))
    assert send_and_get_counts(stale_record) == [*examples.COLOUR_COUNTS, ("teal", "0")]
    assert read_topic(spark, f"{output}/colours-by-user").count() == 6


def test_emits_updates_only_for_affected_profiles(spark, topic, output, progress):
    profiles = topic("profiles")
    for changes in ({"ann": "gold", "bob": "silver"}, {"ann": None, "unknown": None}):
        profiles.send(*(Record(*change) for change in changes.items()))
        locations = {
            "profiles": profiles.location,
            "output": output,
            "progress": progress,
        }
        stream_profile_counts(spark, **locations).catch_up()
    updates_df = read_topic(spark, f"{output}/profile-counts")
    assert get_ordered_values_by_key(updates_df) == {
        "gold": ["1", "0"],
        "silver": ["1"],
    }


def test_balance_totals_reflect_profile_changes(spark, topic, output, progress):
    balances = topic(
        "balances", Record("ann", "1E300"), Record("bob", "0.1"), Record("cy", "7.0")
    )
    profiles = topic("profiles", Record("ann", "gold"), Record("bob", "gold"))

    def run_and_get_totals():
        inputs = {"balances": balances.location, "profiles": profiles.location}
        stream_balance_by_profile(
            spark, **inputs, output=output, progress=progress
        ).catch_up()
        return collect_sorted_rows(balance_by_profile(spark, output))

    assert run_and_get_totals() == [("gold", 2, 1e300)]
    profiles.send(Record("ann", None), Record("cy", ""))
    balances.send(Record("cy", "-2.5"))
    assert crash_after_every_write(run_and_get_totals) == [
        ("", 1, -2.5),
        ("gold", 1, 0.1),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_stored_accounts_are_scanned_and_shuffled_once(
    spark, topic, output, progress, written_plans
):
    balances = topic("balances")
    profiles = topic("profiles", Record("ann", "gold"))
    inputs = {"balances": balances.location, "profiles": profiles.location}
    for balance in ("1.0", "3.0"):
        balances.send(Record("ann", balance))
        stream_balance_by_profile(
            spark, **inputs, output=output, progress=progress
        ).catch_up()

    assert collect_sorted_rows(balance_by_profile(spark, output)) == [("gold", 1, 3.0)]
    plan = written_plans[f"{output}/balance-by-profile/changes/batch=1"]
    # One scan for the table and one for the batch; one shuffle by account and one by profile.
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)


@pytest.mark.usefixtures("at_any_size")
def test_totals_ignore_stale_duplicate_and_null_key_records(
    spark, topic, output, progress
):
    initial_balances = {
        "ann": "1.0",
        "bob": "2.0",
        "": "4.0",
        "untouched": "8.0",
        None: "16.0",
    }
    balances = topic(
        "balances",
        *(Record(key, value, msg_offset=9) for key, value in initial_balances.items()),
    )
    profiles = topic(
        "profiles", *(Record(key, "gold", msg_offset=9) for key in initial_balances)
    )

    def run_and_get_totals():
        inputs = {"balances": balances.location, "profiles": profiles.location}
        stream_balance_by_profile(
            spark, **inputs, output=output, progress=progress
        ).catch_up()
        return collect_sorted_rows(balance_by_profile(spark, output))

    assert run_and_get_totals() == [("gold", 4, 15.0)]
    profile_update = Record("", "silver", msg_partition=1, msg_offset=9)
    profiles.send(
        Record("ann", None, msg_offset=8),
        profile_update,
        profile_update,
        Record("no balance", "gold"),
    )
    balances.send(
        Record("ann", "99.0", msg_offset=8), Record("bob", None, msg_offset=10)
    )
    assert run_and_get_totals() == [("gold", 2, 9.0), ("silver", 1, 4.0)]
    balances.send(Record(None, "32.0"))
    assert run_and_get_totals() == [("gold", 2, 9.0), ("silver", 1, 4.0)]


def test_discount_change_propagates_to_members_from_earlier_batches(
    spark, topic, output, progress
):
    profiles = topic("profiles", Record("ann", "gold"), Record("bob", "gold"))
    discounts = topic("discounts", make_discount("gold", 5), make_discount("twin", 5))
    inputs = {"profiles": profiles.location, "discounts": discounts.location}

    def catch_up():
        stream_discount_changes(
            spark, **inputs, output=output, progress=progress
        ).catch_up()

    catch_up()
    profiles.send(Record("bob", "twin", timestamp_at(hours=1)))
    discounts.send(Record("gold", None, timestamp_at(hours=1)))
    crash_after_every_write(catch_up)
    discount_added = '{"profile":"gold","old_discount":null,"new_discount":5.0}'
    discount_removed = '{"profile":"gold","old_discount":5.0,"new_discount":null}'
    changes_df = read_topic(spark, f"{output}/discount-changes")
    assert get_ordered_values_by_key(changes_df) == {
        "ann": [discount_added, discount_removed],
        "bob": [discount_added],
    }
