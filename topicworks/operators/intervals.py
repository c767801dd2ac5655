"""Interval joins and time-range counts between two topics that share a join key."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.functions.clock import (
    interval_literal,
    duration_to_millis,
    millis_between,
    period_index,
)
from topicworks.operators.as_of import scan_as_of
from topicworks.operators.scan import last_value, next_value, running_sum, scan
from topicworks.operators.segments import Segments
from topicworks.sources.scratch import materialize

# Wider time slots replicate fewer rows into a second slot, but need more comparisons for hot keys.
WINDOWS_PER_SLOT = 4

_UNBOUNDED = Window.unboundedFollowing


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    window: timedelta,
) -> DataFrame:
    """Join rows with equal keys whose timestamps differ by at most `window` in either direction.

    The join key must be the only shared column. Joining on the key and a time slot spreads hot
    keys across tasks and limits comparisons to rows that are close in time. Adaptive query
    execution splits any slot that is still too large.
    """
    slot_width = window * WINDOWS_PER_SLOT
    tolerance = interval_literal(window)
    earliest = F.col(right_time) - tolerance
    latest = F.col(right_time) + tolerance
    slots = F.sequence(
        period_index(earliest, slot_width), period_index(latest, slot_width)
    )
    slotted_left = left.withColumn("_slot", period_index(left_time, slot_width))
    slotted_right = right.withColumnRenamed(key, "_right_key").withColumn(
        "_right_slot", F.explode(slots)
    )
    condition = (
        (F.col(key) == F.col("_right_key"))
        & (F.col("_slot") == F.col("_right_slot"))
        & F.col(left_time).between(earliest, latest)
    )
    return slotted_left.join(slotted_right, condition).drop(
        "_slot", "_right_slot", "_right_key"
    )


def with_nearest_event_gap(facts: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Add `gap_ms`, the time between each fact and the nearest event with the same key, if any."""
    times = events.select(
        key, "msg_ts", *POSITION_COLUMNS, F.col("msg_ts").alias("_event_ts")
    )
    event_ts = F.col("_event_ts")
    with_adjacent_events = scan_as_of(
        facts, times, key, _before=last_value(event_ts), _after=next_value(event_ts)
    )
    gap = F.least(
        millis_between("_before", "msg_ts"), millis_between("msg_ts", "_after")
    )
    return with_adjacent_events.select(*facts.columns, gap.alias("gap_ms"))


@dataclass(frozen=True)
class Span:
    """An inclusive time range from `first` to `last`, relative to a fact; None means unbounded.

    `flag` optionally names a boolean event column; only events where it is true are counted.
    """

    first: timedelta | None = None
    last: timedelta | None = None
    flag: str | None = None

    @classmethod
    def around(cls, window: timedelta, flag: str | None = None) -> "Span":
        return cls(-window, window, flag)


@dataclass(frozen=True)
class _SpanBoundary:
    """An inclusive cutoff for a running event count, `shift` milliseconds after a fact."""

    shift: int
    flag: str | None


def count_in_spans(
    facts: DataFrame, events: DataFrame, key: str, /, **spans: Span
) -> DataFrame:
    """Add a column per span counting events with the fact's key whose `msg_ts` is in that span.

    Each count is the difference between the running counts at the span's boundaries, which avoids
    a pairwise join. Null keys match no events.
    """
    span_bounds = {name: _span_boundaries(span) for name, span in spans.items()}
    distinct = dict.fromkeys(
        bound for pair in span_bounds.values() for bound in pair if bound
    )
    bounds = {bound: f"_up_to_{index}" for index, bound in enumerate(distinct)}
    flags = list(dict.fromkeys(bound.flag for bound in bounds if bound.flag))

    keyed_events = events.where(F.col(key).isNotNull()).select(
        key, "msg_ts", *POSITION_COLUMNS, *flags
    )
    timeline = (
        facts.select(
            key, "msg_ts", *POSITION_COLUMNS, F.struct(*facts.columns).alias("_fact")
        )
        .unionByName(keyed_events, allowMissingColumns=True)
        .withColumn("_ms", F.unix_millis("msg_ts"))
    )
    segments = Segments.measure(timeline, [key], ["_ms", *POSITION_COLUMNS])
    if segments.any_busy:
        timeline = materialize(timeline)
        regular = timeline.where(~segments.is_busy())
        skewed = timeline.where(segments.is_busy())
        counted = _count_by_window(regular, key, bounds).union(
            _count_by_scan(skewed, key, bounds)
        )
    else:
        counted = _count_by_window(timeline, key, bounds)

    counts = [
        (F.col(bounds[end]) - (F.col(bounds[start]) if start else 0)).alias(name)
        for name, (start, end) in span_bounds.items()
    ]
    return counted.select("_fact.*", *counts)


def _span_boundaries(span: Span) -> tuple[_SpanBoundary | None, _SpanBoundary]:
    start = (
        None
        if span.first is None
        else _SpanBoundary(duration_to_millis(span.first) - 1, span.flag)
    )
    return start, _SpanBoundary(
        _UNBOUNDED if span.last is None else duration_to_millis(span.last), span.flag
    )


def _count_indicator(flag: str | None) -> Column:
    return F.when(F.col(flag) if flag else F.col("_fact").isNull(), 1)


def _count_by_window(
    timeline: DataFrame, key: str, bounds: dict[_SpanBoundary, str]
) -> DataFrame:
    """Count events for keys that fit in one task. Each expanding window frame takes one pass."""
    window = Window.partitionBy(key).orderBy("_ms")
    counts = [
        F.count(_count_indicator(bound.flag))
        .over(window.rangeBetween(Window.unboundedPreceding, bound.shift))
        .alias(name)
        for bound, name in bounds.items()
    ]
    return timeline.select("_fact", *counts).where(F.col("_fact").isNotNull())


def _count_by_scan(
    timeline: DataFrame, key: str, bounds: dict[_SpanBoundary, str]
) -> DataFrame:
    """Count events for hot keys, reading running counts at a marker row per fact and boundary."""
    times = [
        F.lit(b.shift) if b.shift == _UNBOUNDED else F.col("_ms") + b.shift
        for b in bounds
    ]
    markers = (
        timeline.where(F.col("_fact").isNotNull())
        .select(
            key,
            *POSITION_COLUMNS,
            "_fact",
            F.posexplode(F.array(*times)).alias("_edge", "_ms"),
        )
        .withColumn("_fact", F.when(F.col("_edge") == 0, F.col("_fact")))
    )
    events = timeline.where(F.col("_fact").isNull()).withColumn("_edge", F.lit(-1))
    aggregates = {
        f"_seen_{b.flag}": running_sum(F.col(f"_one_{b.flag}")) for b in bounds
    }
    indicators = events.withColumns(
        {f"_one_{b.flag}": _count_indicator(b.flag) for b in bounds}
    )
    scanned = scan(
        markers.unionByName(indicators, allowMissingColumns=True),
        [key],
        ["_ms", "_edge", *POSITION_COLUMNS],
        **aggregates,
    )
    counts = [
        F.max(
            F.when(F.col("_edge") == index, F.zeroifnull(f"_seen_{bound.flag}"))
        ).alias(name)
        for index, (bound, name) in enumerate(bounds.items())
    ]
    return (
        scanned.where(F.col("_edge") >= 0)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.any_value("_fact", True).alias("_fact"), *counts)
        .drop(*POSITION_COLUMNS)
    )
