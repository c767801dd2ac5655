"""Streaming jobs over the profile changelog. Last write in log order wins; nulls are tombstones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_SCHEMA, LOG_ORDER
from topicworks.operators.lookup import narrow_to_keys
from topicworks.operators.records import with_positions
from topicworks.operators.tables import last_records
from topicworks.plans.profiles.discounts import discount_changes
from topicworks.plans.profiles.jobs import profile_snapshot
from topicworks.sources.stored import BatchLog, MergedTable
from topicworks.sources.topics import (
    keyed,
    filter_topic,
    stream_table,
    stream_topic,
    union_topics,
)
from topicworks.streaming.job import StreamJob, foreach_batch
from topicworks.streaming.members import make_member_counter
from topicworks.streaming.sinks import merge_into_table

PROFILE_COUNTS_TOPIC = "profile-counts"
DISCOUNT_CHANGES_TOPIC = "discount-changes"
DISCOUNT_CHANGE_VALUE_SCHEMA = (
    "profile string, old_discount double, new_discount double"
)


def get_profile_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table maintained by `stream_profile_table`."""
    return profile_snapshot(spark, f"{output}/profiles")


def stream_profile_table(
    spark: SparkSession, *, profiles: str, output: str, progress: str
) -> StreamJob:
    """Apply upserts and deletes to maintain each user's latest profile in `<output>/profiles`."""
    writer = merge_into_table(
        stream_topic(spark, profiles), get_profile_table(spark, output)
    )
    return StreamJob(spark, progress, {"upsert": writer})


def stream_profile_counts(
    spark: SparkSession, *, profiles: str, output: str, progress: str
) -> StreamJob:
    """Keep the number of users of each profile current in the changelog `<output>/profile-counts`.

    A move or a delete takes one from the profile that the user had.
    """
    update_counts = make_member_counter(
        spark, f"{output}/{PROFILE_COUNTS_TOPIC}", progress, LOG_ORDER
    )
    changes = keyed(stream_topic(spark, profiles))
    return StreamJob(spark, progress, {"count": foreach_batch(changes, update_counts)})


def stream_discount_changes(
    spark: SparkSession, *, profiles: str, discounts: str, output: str, progress: str
) -> StreamJob:
    """Append every change of a user's discount to `<output>/discount-changes`, keyed by user.

    A user may move, or a profile's discount may change for all its members. The two topic folders
    must be filled in order of their records' `arrived_ts`, which is `msg_ts` where they have none.
    """
    output_log = BatchLog(spark, f"{output}/{DISCOUNT_CHANGES_TOPIC}", ENVELOPE_SCHEMA)
    profile_table = MergedTable(
        spark, f"{progress}/profiles", ENVELOPE_SCHEMA, last_records, key="msg_key"
    )
    discount_table = MergedTable(
        spark, f"{progress}/discounts", ENVELOPE_SCHEMA, last_records
    )

    def publish_changes(batch_df: DataFrame, batch_id: int) -> None:
        profile_updates = filter_topic(batch_df, "profiles")
        discount_updates = filter_topic(batch_df, "discounts")
        profile_table.apply(profile_updates, batch_id)
        discount_table.apply(discount_updates, batch_id)
        affected_users = profile_table.look_up(profile_updates, before=batch_id)
        if not discount_updates.isEmpty():
            repriced_profiles = discount_updates.select(
                F.col("msg_key").alias("msg_value")
            )
            members = narrow_to_keys(
                profile_table.read(before=batch_id), repriced_profiles, "msg_value"
            )
            affected_users = affected_users.unionByName(members)
        changes = discount_changes(
            affected_users.unionByName(profile_updates, allowMissingColumns=True),
            discount_table.read(before=batch_id).unionByName(
                discount_updates, allowMissingColumns=True
            ),
        )
        payload = F.struct("profile", "old_discount", "new_discount")
        change_records = changes.select(
            F.col("user_id").alias("msg_key"),
            F.col("changed_at").alias("msg_ts"),
            F.to_json(payload, {"ignoreNullFields": "false"}).alias("msg_value"),
        )
        output_log.append(
            with_positions(change_records, ["msg_ts", "msg_key"], batch_id), batch_id
        )

    schema = f"{ENVELOPE_SCHEMA}, arrived_ts timestamp"
    # Don't split the input by file, or a batch could end at a different arrival time per topic.
    topics = {
        name: stream_table(spark, path, schema, divisible=False)
        for name, path in {"profiles": profiles, "discounts": discounts}.items()
    }
    arrival_ts = F.coalesce("arrived_ts", "msg_ts")
    inputs = keyed(union_topics(topics)).withColumn("arrived_ts", arrival_ts)
    return StreamJob(
        spark, progress, {"publish": foreach_batch(inputs, publish_changes, cache=True)}
    )
