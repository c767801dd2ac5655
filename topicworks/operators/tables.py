"""Convert changelogs to tables and compute aggregates that reflect their updates.

These operators aggregate first, so hot keys are reduced map-side before a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import LOG_ORDER
from topicworks.operators.scan import last_value, scan
from topicworks.sources.topics import keyed


def latest(columns: Sequence[str], order: Sequence[str]) -> Column:
    """Build an aggregate that returns `columns` from a group's latest row as a struct."""
    return F.max_by(F.struct(*columns), F.struct(*order))


def latest_by_key(
    rows: DataFrame, key: str, order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key, with optional aggregates over all of the key's rows."""
    value_columns = [name for name in rows.columns if name != key]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(key)
        .agg(latest(value_columns, order).alias("_latest"), *extra_aggs)
        .select(key, "_latest.*", *aggregates)
    )


def last_records(changelog: DataFrame) -> DataFrame:
    """Return the latest record per key in log order, including tombstones."""
    return latest_by_key(keyed(changelog), "msg_key", LOG_ORDER).select(
        *changelog.columns
    )


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop the records with a null value."""
    return records.where(F.col("msg_value").isNotNull())


def changelog_to_table(changelog: DataFrame) -> DataFrame:
    """Compact a changelog into its current table state.

    Tombstones are dropped after deduplication; dropping them first would restore deleted keys.
    """
    return drop_tombstones(last_records(changelog))


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by `keys` and sums all other columns."""

    def merge(totals: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in totals.columns if name not in keys]
        return totals.groupBy(*keys).agg(*sums)

    return merge


def count_members(
    changes: DataFrame, key: str, group: str, order: Sequence[str]
) -> DataFrame:
    """Count the current (`members`) and all-time (`members_ever`) keys of every group seen.

    A key's latest change sets its current group. A null group removes the key from all groups.
    """
    memberships = changes.groupBy(key, group).agg(
        F.max(F.struct(*order)).alias("_until")
    )
    current = latest_by_key(memberships, key, ["_until"])
    return (
        memberships.select(group, F.lit(False).alias("_now"))
        .union(current.select(group, F.lit(True)))
        .where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(
            F.count_if("_now").alias("members"),
            F.count_if(~F.col("_now")).alias("members_ever"),
        )
    )


def with_previous(
    changes: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding change, or null if none."""
    previous = last_value(F.struct(*columns), include_current=False)
    return scan(changes, [key], order, previous=previous)


def membership_deltas(
    changes: DataFrame, key: str, group: str, order: Sequence[str]
) -> DataFrame:
    """Expand each change into a `delta` of -1 for the key's old group and +1 for its new group."""
    deltas = F.array(
        F.struct(F.col("previous")[group].alias(group), F.lit(-1).alias("delta")),
        F.struct(F.col(group), F.lit(1).alias("delta")),
    )
    other_columns = [name for name in changes.columns if name != group]
    return (
        with_previous(changes, key, order, [group])
        .select(*other_columns, F.inline(deltas))
        .where(F.col(group).isNotNull())
    )
