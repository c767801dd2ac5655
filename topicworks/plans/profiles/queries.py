"""Profile queries over a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.operators.tables import last_records
from topicworks.plans.profiles import jobs, tables
from topicworks.sources.scratch import scratch_folder
from topicworks.sources.topics import table_path, load_topic

SNAPSHOT_TIME = datetime(2025, 3, 17, tzinfo=UTC)


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest profile in log order, excluding deleted users."""
    return tables.active_profiles(
        last_records(load_topic(spark, data_dir, "profile_topic"))
    )


def users_per_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current and all-time users per profile, accounting for updates and deletes."""
    return tables.count_profile_members(load_topic(spark, data_dir, "profile_topic"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's profile history (SCD Type 2) for point-in-time lookups."""
    return jobs.build_profile_history(
        spark,
        profiles=table_path(data_dir, "profile_topic"),
        output=scratch_folder(spark, "history"),
    )


def profile_snapshot_merge(
    spark: SparkSession, data_dir: str, snapshot_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge the records at or after `snapshot_time` into a stored snapshot and return the diff.

    The merge is submitted twice to simulate a scheduler retry, and is applied only once.
    """
    changelog = load_topic(spark, data_dir, "profile_topic")
    is_incremental = F.col("msg_ts") >= snapshot_time
    snapshot = jobs.profile_snapshot(spark, scratch_folder(spark, "profiles"))
    snapshot.apply(changelog.where(~is_incremental), batch_id=0)
    jobs.merge_into_snapshot(snapshot, changelog.where(is_incremental), batch_id=1)
    return jobs.merge_into_snapshot(
        snapshot, changelog.where(is_incremental), batch_id=1
    )


def compact_profile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the profile changelog to each user's latest record plus the last seven days."""
    return jobs.compact_changelog(
        spark,
        changelog=table_path(data_dir, "profile_topic"),
        output=scratch_folder(spark, "archive"),
    )
