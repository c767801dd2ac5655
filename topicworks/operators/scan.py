"""Skew-tolerant running aggregates (prefix scans) over each key's ordered rows.

Each segment of a key is scanned in its own window partition. The segments of hot keys are also
aggregated, and each is initialized with the combined aggregate of the preceding segments.
When there are no hot keys, a scan is a single ordinary window.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from topicworks.operators.lookup import lookup_join
from topicworks.operators.segments import KEY, SEGMENT, Segments
from topicworks.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate that ignores nulls. It is null until the first non-null value."""

    value: Column
    # Aggregates over an ordered window frame.
    accumulate: Callable[[Column], Column]
    # Computes the same aggregate over a whole segment, given the value and the row's sort key.
    summarise: Callable[[Column, Column], Column]
    # Merges the initial value from other segments with the result within this segment.
    combine: Callable[[Column, Column], Column]
    include_current: bool = True
    backwards: bool = False


def running_sum(value: Column, *, include_current: bool = True) -> RunningAggregate:
    """Return the running sum. Use `ordered_totals` when exact floating-point rounding matters."""
    return RunningAggregate(
        value, F.sum, lambda v, _: F.sum(v), _null_safe_add, include_current
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number."""
    return running_sum(F.lit(1))


def running_max(value: Column, *, include_current: bool = True) -> RunningAggregate:
    """Return the running maximum."""
    return RunningAggregate(
        value, F.max, lambda v, _: F.max(v), F.greatest, include_current
    )


def running_min(value: Column) -> RunningAggregate:
    """Return the running minimum."""
    return RunningAggregate(value, F.min, lambda v, _: F.min(v), F.least)


def last_value(value: Column, *, include_current: bool = True) -> RunningAggregate:
    """Return the most recent non-null value (forward fill)."""
    return _nearest_non_null(value, F.max_by, include_current, backwards=False)


def next_value(value: Column, *, include_current: bool = True) -> RunningAggregate:
    """Return the next non-null value (backward fill)."""
    return _nearest_non_null(value, F.min_by, include_current, backwards=True)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key. See `Segments.measure` for input requirements."""
    segments = Segments.measure(df, keys, order)
    return scan_segments(segments.assign(df), segments, **aggs).drop(SEGMENT)


def scan_segments(
    df: DataFrame, segments: Segments, /, **aggs: RunningAggregate
) -> DataFrame:
    """Scan rows that already have segment IDs. Chained calls share a single shuffle."""
    results = {
        name: agg.accumulate(agg.value).over(
            _running_window(
                segments.groups, segments.order, agg.backwards, agg.include_current
            )
        )
        for name, agg in aggs.items()
    }
    if not segments.any_busy:
        return df.withColumns(results)

    combined = {
        name: agg.combine(F.col("_handed")[name], results[name])
        for name, agg in aggs.items()
    }
    keyed = df.select("*", segments.key())
    initial = _segment_initial_values(df, segments, aggs)
    initial_types = [field.dataType for field in initial.schema["_handed"].dataType]
    if all(isinstance(data_type, NumericType) for data_type in initial_types):
        with_initial = keyed.join(F.broadcast(initial), [KEY, SEGMENT], "left")
    else:
        # Strings and arrays can be arbitrarily large, so check the size before broadcasting.
        with_initial = lookup_join(keyed, materialize(initial), [KEY, SEGMENT], "left")
    return with_initial.withColumns(combined).drop(KEY, "_handed")


def _segment_initial_values(
    df: DataFrame, segments: Segments, aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Return initial values per hot-key segment. The number of split points bounds the rows."""
    sort_key = F.struct(*segments.order)
    has_value = reduce(operator.or_, [agg.value.isNotNull() for agg in aggs.values()])
    summaries = (
        df.where(segments.is_busy() & has_value)
        .groupBy(segments.key(), SEGMENT)
        .agg(
            *[
                agg.summarise(agg.value, sort_key).alias(name)
                for name, agg in aggs.items()
            ]
        )
    )
    initial_values = [
        agg.accumulate(F.col(name))
        .over(_running_window([KEY], [SEGMENT], agg.backwards, include_current=False))
        .alias(name)
        for name, agg in aggs.items()
    ]
    return (
        segments.busy_segments()
        .join(summaries, [KEY, SEGMENT], "left")
        .select(KEY, SEGMENT, F.struct(*initial_values).alias("_handed"))
    )


def _running_window(
    groups: Sequence[str], order: Sequence[str], backwards: bool, include_current: bool
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    return (
        Window.partitionBy(*groups)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )


def _null_safe_add(handed: Column, own: Column) -> Column:
    return F.coalesce(handed + own, own, handed)


def _nearest_non_null(
    value: Column, agg_fn: Callable, include_current: bool, backwards: bool
) -> RunningAggregate:
    return RunningAggregate(
        value,
        accumulate=lambda v: F.last(v, ignorenulls=True),
        summarise=lambda v, sort_key: agg_fn(v, F.when(v.isNotNull(), sort_key)),
        combine=lambda handed, own: F.coalesce(own, handed),
        include_current=include_current,
        backwards=backwards,
    )
