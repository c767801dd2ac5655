"""Test running aggregates against a Python loop over each key's rows."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from topicworks.operators import segments as segments_module
from topicworks.operators.scan import (
    last_value,
    next_value,
    running_count,
    running_max,
    running_min,
    running_sum,
    scan,
)
from topicworks.operators.segments import SEGMENT, Segments
from topicworks.settings import SEGMENT_ROWS, configured


@pytest.mark.usefixtures("at_any_size")
def test_running_aggregates_match_reference(spark):
    rng = Random(3)
    # Some segments of the hot key contain only nulls, so values must propagate across them.
    values = [
        None if 60 < n < 160 else rng.choice([None, *range(-5, 6)]) for n in range(240)
    ]
    keys = [rng.choice(["busy", "busy", None, f"k{n % 30}"]) for n in range(240)]
    data = list(zip(keys, range(240), values))
    value_col = F.col("value")
    result_df = scan(
        create_df(spark, "key string, place int, value int", data),
        ["key"],
        ["place"],
        count=running_count(),
        total=running_sum(value_col),
        earlier=running_sum(value_col, include_current=False),
        high=running_max(value_col),
        low=running_min(value_col),
        last=last_value(value_col, include_current=False),
        next=next_value(value_col),
    )

    expected = []
    for _, group in groupby(
        sorted(data, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group = list(group)
        for count, row in enumerate(group, 1):
            preceding, through_current, from_current = (
                [v for _, _, v in frame if v is not None]
                for frame in (group[: count - 1], group[:count], group[count - 1 :])
            )
            sums = (
                sum(through_current) if through_current else None,
                sum(preceding) if preceding else None,
            )
            extremes = (
                max(through_current, default=None),
                min(through_current, default=None),
            )
            neighbours = (
                preceding[-1] if preceding else None,
                from_current[0] if from_current else None,
            )
            expected.append((*row, count, *sums, *extremes, *neighbours))
    assert_same_rows(collect_sorted_rows(result_df), expected)


def skewed_records(spark, num_rows):
    """Generate records with identical timestamps, a third of which share one hot key."""
    return spark.range(num_rows).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"),
        F.lit(0).alias("time"),
        F.lit(0).alias("msg_partition"),
        F.col("id").alias("msg_offset"),
    )


def test_hot_key_is_split_evenly_despite_identical_timestamps(spark):
    records_df = skewed_records(spark, 3_000_000)
    segments = Segments.measure(records_df, ["key"], ["time", "msg_offset"])
    hot_key_df = records_df.where(segments.is_busy())
    sizes = [
        size
        for _, size in collect_sorted_rows(
            segments.assign(hot_key_df).groupBy(SEGMENT).count()
        )
    ]
    assert sum(sizes) == 1_000_000
    assert max(sizes) < 2 * segments.size


def test_segment_size_grows_to_limit_split_points(spark, monkeypatch):
    monkeypatch.setattr(segments_module, "MAX_CUTS", 16)
    segments = Segments.measure(
        skewed_records(spark, 30_000_000), ["key"], ["msg_offset"]
    )
    assert 1 < segments.most_cuts <= 16
    assert segments.size == pytest.approx(30_000_000 / 16, rel=0.1)


def test_scan_scales_to_many_split_points_and_hot_keys(spark):
    key_col = F.when(F.col("key") < 0, -1).otherwise(F.col("key") % 50_000)
    records_df = skewed_records(spark, 300_000).withColumn("key", key_col)
    with configured(spark, {SEGMENT_ROWS.name: 1}):
        result_df = scan(
            records_df, ["key"], ["time", "msg_offset"], place=running_count()
        )
    hottest_key_rows = collect_sorted_rows(
        result_df.where("key < 0"), "msg_offset", "place"
    )
    assert hottest_key_rows == [(3 * i, i + 1) for i in range(100_000)]
