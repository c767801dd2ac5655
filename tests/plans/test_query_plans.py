"""Tests for physical plan properties that keep jobs fast on large topics."""

import pytest
from pyspark.sql import functions as F

from topicworks.functions.clock import HOUR
from topicworks.operators.intervals import interval_join
from topicworks.operators.lookup import lookup_join
from topicworks.plans.bank.queries import daily_account_statements
from topicworks.plans.orders.queries import discounted_orders, expensive_orders
from topicworks.plans.profiles.queries import current_profiles
from topicworks.plans.topics.queries import (
    copartition_check,
    hot_keys_approx,
    replay_offsets,
)
from topicworks.plans.users.queries import orders_with_balance
from topicworks.settings import BROADCAST_BYTES, SEGMENT_ROWS, configured
from topicworks.sources.scratch import materialize


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(query):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            query(spark, sample_data).explain()
        return capsys.readouterr().out

    return explain


def test_payload_is_parsed_once_in_jvm_without_shuffle(plan_of):
    plan = plan_of(expensive_orders)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_hot_key_aggregation_parses_only_hot_key_events(spark, plan_of):
    with configured(spark, {SEGMENT_ROWS.name: 320}):
        plan = plan_of(orders_with_balance)
    # Orders and movements are parsed once each; hot-key movements are parsed a second time.
    assert plan.count("parseJson") == 3
    assert "xxhash64(msg_key" in plan.rpartition("parseJson")[2]


def test_discounts_are_broadcast_only_within_size_threshold(spark, plan_of):
    plan = plan_of(discounted_orders)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(profile" not in plan
    with configured(spark, {BROADCAST_BYTES.name: 100}):
        assert "Broadcast" not in plan_of(discounted_orders)


def test_pricing_does_not_reparse_discounts_after_size_check(plan_of):
    assert plan_of(discounted_orders).count("parseJson") == 1


@pytest.mark.parametrize("query", [current_profiles, daily_account_statements])
def test_hot_keys_are_partially_aggregated_before_first_shuffle(plan_of, query):
    pre_shuffle_plan = plan_of(query).rpartition("Exchange")[2]
    assert "partial_" in pre_shuffle_plan
    assert "PushedFilters: [IsNotNull(msg_key)]" in pre_shuffle_plan


@pytest.mark.parametrize("query", [copartition_check, hot_keys_approx, replay_offsets])
def test_key_and_offset_checks_prune_payload_column(plan_of, query):
    assert "msg_value" not in plan_of(query)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("by_time", [False, True], ids=["lookup", "interval"])
def test_shuffle_join_splits_partitions_skewed_by_duplicates(spark, capsys, by_time):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(60_000).select(
        "id", skewed_key, F.timestamp_seconds(skewed_key).alias("time")
    )
    lookup_df = facts_df.groupBy("key").agg(F.max("time").alias("other_time"))
    if by_time:
        joined_df = interval_join(
            facts_df, materialize(lookup_df), "key", "time", "other_time", HOUR
        )
    else:
        joined_df = lookup_join(facts_df, lookup_df, "key")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 100,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with configured(spark, skew_join_conf):
        assert joined_df.toArrow().num_rows == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
