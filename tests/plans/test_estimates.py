"""Validate queries that have no exact SQL equivalent against exact counts."""

import math
import zlib
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_stored_records,
)
from topicworks.plans.bank.queries import active_accounts_approx
from topicworks.plans.orders.queries import payment_delay_quantiles
from topicworks.plans.topics.delivery_checks import find_hot_keys
from topicworks.plans.topics.queries import (
    LARGE_KEYED_TOPICS,
    hot_keys_approx,
    partition_count_sizing,
)


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_non_null_keys(data_dir, topic):
    return [key for key, *_ in read_stored_records(data_dir, topic) if key is not None]


def test_active_account_estimates_are_within_five_percent(spark, data_dir):
    activity = collect_sorted_rows(
        run_sql(data_dir, "SELECT utc_day, account FROM keyed_movements")
    )

    def get_expected_count(end_day, window_days):
        exact_count = len(
            {
                account
                for day, account in activity
                if end_day - timedelta(window_days) < day <= end_day
            }
        )
        return pytest.approx(exact_count, rel=0.05)

    movements_per_day = Counter(day for day, _ in activity)
    assert collect_sorted_rows(active_accounts_approx(spark, data_dir)) == [
        (day, count, get_expected_count(day, 1), get_expected_count(day, 7))
        for day, count in movements_per_day.items()
    ]


def test_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact_delays = run_sql(
        data_dir,
        """SELECT utc_day, list(p.ms - o.ms ORDER BY p.ms - o.ms)
           FROM (SELECT order_id, min(ms) ms, min(utc_day) utc_day FROM valid_orders GROUP BY 1) o
           JOIN (SELECT order_id, min(ms) ms FROM paid_reports GROUP BY 1) p USING (order_id)
           GROUP BY utc_day""",
    )
    estimates = collect_sorted_rows(payment_delay_quantiles(spark, data_dir))
    for (day, count, *values), (exact_day, delays) in zip(
        estimates, collect_sorted_rows(exact_delays), strict=True
    ):
        assert (day, count) == (exact_day, len(delays))
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            assert (
                value
                in delays[min_rank - 1 : math.ceil((quantile + 0.005) * count) + 1]
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    hot_key_rows = collect_sorted_rows(hot_keys_approx(spark, data_dir))
    for topic in LARGE_KEYED_TOPICS:
        counts = Counter(read_non_null_keys(data_dir, topic))
        total = counts.total()
        stats_by_key = {
            key: stats
            for topic_name, key, *stats in hot_key_rows
            if topic_name == topic
        }
        assert {key for key, count in counts.items() if count >= total / 100} <= set(
            stats_by_key
        )
        for key, stats in stats_by_key.items():
            assert counts[key] >= total / 200
            assert stats == [total, pytest.approx(counts[key], abs=total / 400)]


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 10, "hot")
        .when(bucket < 14, "warm")
        .otherwise(F.col("id").cast("string"))
    )
    records_df = spark.range(1_000_000).select(
        F.lit("t").alias("topic"), key.alias("msg_key")
    )
    expected_count = pytest.approx(10_000, abs=500)
    assert collect_sorted_rows(find_hot_keys(records_df, 0.01)) == [
        ("t", "hot", 1_000_000, expected_count)
    ]


def test_partition_loads_match_exact_hash_partitioning(spark, data_dir):
    expected = []
    for topic in LARGE_KEYED_TOPICS:
        keys = read_non_null_keys(data_dir, topic)
        for num_partitions in (1, 7, 500):
            loads = Counter(
                zlib.crc32(key.encode()) % num_partitions for key in keys
            ).values()
            expected.append(
                (topic, num_partitions, len(loads), max(loads), len(keys) / max(loads))
            )
    assert_same_rows(
        collect_sorted_rows(partition_count_sizing(spark, data_dir, (1, 7, 500))),
        expected,
    )
