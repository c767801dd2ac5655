"""Test ordered totals against Python loops, using cent amounts with order-dependent rounding."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from topicworks.operators import ordered_totals
from topicworks.plans.bank import balances
from topicworks.sources.scratch import materialize

SCHEMA = "account string, msg_offset bigint, movement double"


def reference_totals_with_declines(amounts):
    total = 0.0
    declined_count = 0
    declined_amount = 0.0
    for amount in amounts:
        if total + amount < 0:
            declined_count = declined_count + 1
            declined_amount = declined_amount + amount
        else:
            total += amount
    return total, len(amounts) - declined_count, declined_count, declined_amount


def generate_zero_sum_amounts(rng, num_triples):
    """Generate credit pairs with offsetting debits, so rounding error determines the total's sign."""
    credit_cents = [
        (rng.randrange(1, 9999), rng.randrange(1, 9999)) for _ in range(num_triples)
    ]
    return [amount / 100 for a, b in credit_cents for amount in (a, b, -a - b)]


def assert_matches_reference(spark, accounts):
    rows = [
        (key, *entry)
        for key, amounts in accounts.items()
        for entry in enumerate(amounts)
    ]
    Random(0).shuffle(rows)
    metadata_cols = {
        "msg_partition": F.lit(0),
        "msg_ts": F.timestamp_seconds("msg_offset"),
    }
    movements_df = materialize(
        create_df(spark, SCHEMA, rows).withColumns(metadata_cols)
    )
    running_totals = {
        key: list(accumulate(amounts)) for key, amounts in accounts.items()
    }

    assert collect_sorted_rows(
        balances.running_balances(movements_df), "account", "seq", "balance"
    ) == [
        (key, *entry) for key in accounts for entry in enumerate(running_totals[key], 1)
    ]
    assert collect_sorted_rows(balances.balances_with_declines(movements_df)) == [
        (key, *reference_totals_with_declines(amounts))
        for key, amounts in accounts.items()
    ]
    lowest_balances = [
        (key, min(episode))
        for key in accounts
        for is_overdrawn, episode in groupby(
            running_totals[key], lambda total: total < 0
        )
        if is_overdrawn
    ]
    assert collect_sorted_rows(
        balances.find_overdraft_episodes(movements_df), "account", "lowest_balance"
    ) == sorted(lowest_balances)

    opening_balances_df = create_df(
        spark,
        "account string, balance double",
        [(key, running_totals[key][1]) for key in accounts],
    )
    resumed_df = balances.resume_running_balances(
        movements_df.where("msg_offset > 1"), opening_balances_df
    )
    assert collect_sorted_rows(
        balances.overdraft_alerts(resumed_df), "account", "msg_offset", "balance"
    ) == [
        (key, offset, total)
        for key in accounts
        for offset, total in enumerate(running_totals[key][2:], 2)
        if (total < 0) != (running_totals[key][offset - 1] < 0)
    ]


@pytest.mark.usefixtures("at_any_size")
def test_totals_match_reference_with_small_segments_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordered_totals, "BLOCK_ROWS", 5)
    rng = Random(5)
    accounts = {
        "always declined": [-1.0] * 40,
        "declined at the end": [1.0] * 60 + [-61.0, -60.0],
        "nets to zero": generate_zero_sum_amounts(rng, 60),
        "never declined": [2.0, -1.0] * 30,
        "often declined": [rng.randrange(-4000, 2000) / 100 for _ in range(150)],
        "rounded below zero": [0.3, -0.1, -0.2],
    }
    assert_matches_reference(spark, accounts)


def test_hot_key_totals_match_reference_with_default_settings(spark):
    assert_matches_reference(
        spark, {"clearing": generate_zero_sum_amounts(Random(1), 60_000)}
    )
