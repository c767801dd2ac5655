"""Jobs that persist profile tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from topicworks.envelope import ENVELOPE_SCHEMA
from topicworks.operators.tables import last_records
from topicworks.plans.profiles.tables import (
    compacted,
    diff_profiles,
    build_validity_periods,
)
from topicworks.sources.stored import MergedTable, write_version
from topicworks.sources.topics import read_topic


def profile_snapshot(spark: SparkSession, location: str) -> MergedTable:
    """Return the snapshot table holding each user's latest record.

    Tombstones are retained so that a stale record cannot restore a deleted user.
    """
    return MergedTable(spark, location, ENVELOPE_SCHEMA, last_records)


def merge_into_snapshot(
    snapshot: MergedTable, changes: DataFrame, batch_id: int
) -> DataFrame:
    """Apply upserts and deletes once per `batch_id`, and return the snapshot diff."""
    snapshot.apply(changes, batch_id)
    return diff_profiles(
        snapshot.read(before=batch_id), snapshot.read(before=batch_id + 1)
    )


def merge_profiles(
    spark: SparkSession, *, profiles: str, table: str, batch_id: int
) -> DataFrame:
    """Idempotently merge a batch of profile records into a stored snapshot."""
    snapshot = profile_snapshot(spark, table)
    return merge_into_snapshot(snapshot, read_topic(spark, profiles), batch_id)


def build_profile_history(
    spark: SparkSession, *, profiles: str, output: str
) -> DataFrame:
    """Write each user's profile validity periods to `<output>/profile-history`."""
    periods = build_validity_periods(read_topic(spark, profiles))
    return write_version(periods, f"{output}/profile-history")


def compact_changelog(
    spark: SparkSession, *, changelog: str, output: str, history_days: int = 7
) -> DataFrame:
    """Write a changelog's latest record per key and its recent history to `<output>/compacted`."""
    compacted_records = compacted(
        read_topic(spark, changelog), timedelta(days=history_days)
    )
    return write_version(compacted_records, f"{output}/compacted")
