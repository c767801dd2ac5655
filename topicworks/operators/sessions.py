"""Gap-based sessionization per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicworks.functions.clock import duration_to_millis, millis_between, period_index


def merge_sessions(
    spans: DataFrame, key: str, gap: timedelta, sums: Sequence[str]
) -> DataFrame:
    """Merge each key's spans (`first_ts` to `last_ts`) that are at most `gap` apart into sessions.

    A span can be a single record or a session, so existing sessions can be merged with new records.
    Spans starting in the same time bucket of length `gap` always share a session. Pre-aggregating
    them limits the window input to one row per key and bucket, even for hot keys.
    """
    aggregates = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *[F.sum(name).alias(name) for name in sums],
    ]
    window = Window.partitionBy(key).orderBy("first_ts")
    prev_end = F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.groupBy(key, period_index("first_ts", gap).alias("_period"))
        .agg(*aggregates)
        .withColumn(
            "_after_pause",
            millis_between(prev_end, "first_ts") > duration_to_millis(gap),
        )
        .withColumn("_session", F.count_if("_after_pause").over(window))
        .groupBy(key, "_session")
        .agg(*aggregates)
        .drop("_session")
    )
