"""Tables derived from the profile changelog.

The key is a user ID and the value is a profile name. A null value is a tombstone.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import LOG_ORDER
from topicworks.functions.clock import timestamp_literal, duration_to_millis
from topicworks.operators.scan import last_value, next_value, scan_segments
from topicworks.operators.segments import Segments
from topicworks.operators.tables import (
    count_members,
    last_records,
    latest,
    drop_tombstones,
)
from topicworks.sources.topics import keyed


def active_profiles(latest_records: DataFrame) -> DataFrame:
    """Return the users with an active profile, given each user's latest record."""
    return drop_tombstones(latest_records).select(
        F.col("msg_key").alias("user_id"),
        F.col("msg_value").alias("profile"),
        "msg_offset",
        "msg_ts",
    )


def count_profile_members(changelog: DataFrame) -> DataFrame:
    """Count current and all-time users per profile."""
    member_counts = count_members(keyed(changelog), "msg_key", "msg_value", LOG_ORDER)
    return member_counts.toDF("profile", "users", "users_ever")


def build_validity_periods(changelog: DataFrame) -> DataFrame:
    """Return one row per continuous period in which a user had a profile; `valid_to` is exclusive."""
    changes = keyed(changelog)
    segments = Segments.measure(changes, ["msg_key"], ["msg_ts", *LOG_ORDER])
    latest_per_timestamp = (
        changes.groupBy("msg_key", "msg_ts")
        .agg(latest([*LOG_ORDER, "msg_value"], LOG_ORDER).alias("last"))
        .select("msg_key", "msg_ts", "last.*")
    )
    # Wrap the value in a struct so that tombstones are not skipped as nulls.
    previous_value = last_value(F.struct("msg_value"), include_current=False)
    with_previous = scan_segments(
        segments.assign(latest_per_timestamp), segments, before=previous_value
    )
    transitions = with_previous.where(
        ~F.col("msg_value").eqNullSafe(F.col("before.msg_value"))
    )
    next_transition_ts = next_value(F.col("msg_ts"), include_current=False)
    return drop_tombstones(
        scan_segments(transitions, segments, valid_to=next_transition_ts)
    ).select(
        F.col("msg_key").alias("user_id"),
        F.col("msg_ts").alias("valid_from"),
        "valid_to",
        F.col("msg_value").alias("profile"),
    )


def diff_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots and classify the change for every user with a profile in either."""
    old_profiles = active_profiles(before).select(
        "user_id", F.col("profile").alias("old_profile")
    )
    new_profiles = active_profiles(after).select(
        "user_id", F.col("profile").alias("new_profile")
    )
    change_kind = (
        F.when(F.isnull("old_profile"), "inserted")
        .when(F.isnull("new_profile"), "deleted")
        .when(F.col("old_profile") == F.col("new_profile"), "unchanged")
        .otherwise("updated")
    )
    return old_profiles.join(new_profiles, "user_id", "full").withColumn(
        "change_kind", change_kind
    )


def compacted(changelog: DataFrame, retention: timedelta) -> DataFrame:
    """Keep the latest record per key, plus keyed records within `retention` of the max `msg_ts`."""
    max_ts_ms = changelog.agg(F.max(F.unix_millis("msg_ts"))).first()[0] or 0
    is_recent = F.col("msg_ts") >= timestamp_literal(
        max_ts_ms - duration_to_millis(retention)
    )
    return (
        keyed(changelog)
        .where(is_recent)
        .union(last_records(changelog).where(~is_recent))
    )
