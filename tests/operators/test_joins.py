"""Test temporal joins against nested-loop reference implementations."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Record,
    assert_same_rows,
    timestamp_at,
    create_records_df,
    collect_sorted_rows,
)
from topicworks.operators.as_of import as_of_join, as_of_lookup
from topicworks.operators.intervals import (
    Span,
    count_in_spans,
    interval_join,
    with_nearest_event_gap,
)

WINDOW = timedelta(minutes=5)
MILLISECOND = timedelta(milliseconds=1)

pytestmark = pytest.mark.usefixtures("at_any_size")


def random_records(seed, keys):
    """Generate records with timestamps on window boundaries or one millisecond to either side."""
    rng = Random(seed)
    return [
        Record(
            rng.choice(["busy"] * 4 + keys),
            rng.choice(["x", "y", None]),
            timestamp_at(
                minutes=5 * rng.randrange(12), milliseconds=rng.choice([-1, 0, 0, 1])
            ),
            i % 2,
            i // 2,
        )
        for i in range(90)
    ]


FACTS = random_records(1, ["a", "", None, "only facts"])
EVENTS = random_records(2, ["a", "", None, "only events"])


def get_matching_events(fact):
    return [
        event
        for event in EVENTS
        if fact.msg_key is not None and event.msg_key == fact.msg_key
    ]


def get_value_as_of(fact):
    candidates = [
        event for event in get_matching_events(fact) if event.msg_ts <= fact.msg_ts
    ]
    latest_event = max(
        candidates,
        key=lambda e: (e.msg_ts, e.msg_offset, e.msg_partition),
        default=None,
    )
    return latest_event and latest_event.msg_value


@pytest.fixture
def facts(spark):
    return create_records_df(spark, *FACTS)


@pytest.fixture
def events(spark):
    return create_records_df(spark, *EVENTS).withColumnRenamed("msg_value", "state")


@pytest.mark.parametrize("join", [as_of_join, as_of_lookup])
def test_as_of_join_uses_latest_event_at_or_before_fact(facts, events, join):
    joined_df = join(facts, events, "msg_key", ["state"])
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*fact, get_value_as_of(fact)) for fact in FACTS],
    )


def test_interval_join_returns_each_pair_within_window_once(facts, events):
    right_df = events.select("msg_key", F.col("msg_ts").alias("event_ts"), "state")
    joined_df = interval_join(facts, right_df, "msg_key", "msg_ts", "event_ts", WINDOW)
    expected = [
        (*fact, event.msg_ts, event.msg_value)
        for fact in FACTS
        for event in get_matching_events(fact)
        if abs(event.msg_ts - fact.msg_ts) <= WINDOW
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected)


def test_nearest_event_gap_considers_earlier_and_later_events(facts, events):
    def expected_gap_ms(fact):
        gaps = [
            abs(event.msg_ts - fact.msg_ts) // MILLISECOND
            for event in get_matching_events(fact)
        ]
        return min(gaps, default=None)

    assert_same_rows(
        collect_sorted_rows(with_nearest_event_gap(facts, events, "msg_key")),
        [(*fact, expected_gap_ms(fact)) for fact in FACTS],
    )


def test_counts_events_in_bounded_unbounded_and_filtered_spans(facts, events):
    counts_df = count_in_spans(
        facts,
        events.withColumn("is_x", F.col("state") == "x"),
        "msg_key",
        ever=Span(),
        before=Span(last=-MILLISECOND),
        near=Span.around(WINDOW),
        near_x=Span.around(WINDOW, "is_x"),
    )

    def expected_counts(fact):
        matches = get_matching_events(fact)
        window_values = [
            event.msg_value
            for event in matches
            if abs(event.msg_ts - fact.msg_ts) <= WINDOW
        ]
        return (
            len(matches),
            sum(e.msg_ts < fact.msg_ts for e in matches),
            len(window_values),
            window_values.count("x"),
        )

    assert_same_rows(
        collect_sorted_rows(counts_df),
        [(*fact, *expected_counts(fact)) for fact in FACTS],
    )
