"""As-of (point-in-time) joins that match each fact to its key's state at the fact's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicworks.envelope import LOG_ORDER
from topicworks.operators.lookup import fits_broadcast
from topicworks.operators.scan import RunningAggregate, last_value, scan

# A broadcast join compares each fact with every version of its key, so cap the versions per key.
MAX_BROADCAST_VERSIONS = 256


def scan_as_of(
    facts: DataFrame, events: DataFrame, key: str, /, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each key's events, evaluated as of each fact's `msg_ts`.

    Facts and events are unioned into one timeline, so cost scales with the sum of their sizes
    rather than the product. Events with the same timestamp as a fact sort before it, in log order.
    Aggregate inputs must be null on fact rows, which holds if they read event-only columns. Null
    keys match no events.
    """
    timeline = facts.withColumn("_is_fact", F.lit(True)).unionByName(
        events.where(F.col(key).isNotNull()).withColumn("_is_fact", F.lit(False)),
        allowMissingColumns=True,
    )
    scanned = scan(timeline, [key], ["msg_ts", "_is_fact", *LOG_ORDER], **aggregates)
    return scanned.where("_is_fact").select(*facts.columns, *aggregates)


def as_of_join(
    facts: DataFrame, changes: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Join each fact to the values of its key's latest change at or before its `msg_ts`.

    Values are null if no change matches. A change to null (a delete) overrides earlier values.
    """
    versions = changes.select(
        key, "msg_ts", *LOG_ORDER, F.struct(*values).alias("_change")
    )
    joined = scan_as_of(facts, versions, key, _in_force=last_value(F.col("_change")))
    return joined.select(*facts.columns, "_in_force.*")


def as_of_lookup(
    facts: DataFrame, changes: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Like `as_of_join`, but broadcast the changelog to avoid a shuffle if it is small enough."""
    versions = changes.select(key, "msg_ts", *LOG_ORDER, *values)
    max_versions = versions.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if max_versions > MAX_BROADCAST_VERSIONS or not fits_broadcast(versions):
        return as_of_join(facts, changes, key, values)

    window = Window.partitionBy(key).orderBy("msg_ts", *LOG_ORDER)
    periods = versions.select(
        F.col(key).alias("_period_key"),
        F.col("msg_ts").alias("_from"),
        F.lead("msg_ts").over(window).alias("_until"),
        *values,
    )
    join_condition = (
        (F.col(key) == F.col("_period_key"))
        & (F.col("msg_ts") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("msg_ts") < F.col("_until")))
    )
    return facts.join(F.broadcast(periods), join_condition, "left").select(
        *facts.columns, *values
    )
