"""Data quality and planning queries over the topics in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicworks.payloads import DISCOUNT, MOVEMENT, ORDER, PAYMENT
from topicworks.plans.topics import delivery_checks, jobs, payload_checks, planning
from topicworks.sources.scratch import scratch_folder
from topicworks.sources.topics import table_path, load_topic, load_topics, union_topics

# Maps each JSON topic to its payload schema and the ID column that should match the record key.
JSON_TOPICS = {
    "bank_topic": (MOVEMENT, "user_id"),
    "order_topic": (ORDER, "user_id"),
    "payment_topic": (PAYMENT, "payload_order_id"),
    "discount_topic": (DISCOUNT, "payload_profile"),
}
ALL_TOPICS = (*JSON_TOPICS, "profile_topic", "colour_topic")
LARGE_KEYED_TOPICS = ("bank_topic", "order_topic", "payment_topic", "profile_topic")
CANDIDATE_PARTITION_COUNTS = (3, 6, 12, 24, 48, 96)


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected records from the JSON topics, with the rejection reason."""
    return jobs.collect_dead_letters(
        spark,
        movements=table_path(data_dir, "bank_topic"),
        orders=table_path(data_dir, "order_topic"),
        payments=table_path(data_dir, "payment_topic"),
        discounts=table_path(data_dir, "discount_topic"),
        output=scratch_folder(spark, "dead-letters"),
    )


def key_payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose key differs from the payload ID. Joins and aggregations rely on the key."""
    return union_topics(
        {
            name: payload_checks.find_key_mismatches(
                load_topic(spark, data_dir, name), schema, id_column
            )
            for name, (schema, id_column) in JSON_TOPICS.items()
        }
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's observed fields and JSON types, declared or not, and when they appeared."""
    return union_topics(
        {
            name: payload_checks.field_usage(load_topic(spark, data_dir, name), schema)
            for name, (schema, _) in JSON_TOPICS.items()
        }
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, offset and timestamp ranges, null counts and key skew per topic partition."""
    return delivery_checks.partition_health(
        _read_topic_union(spark, data_dir, *ALL_TOPICS)
    )


def record_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's lateness distribution, to help choose a grace period."""
    return delivery_checks.lateness_bands(
        _read_topic_union(spark, data_dir, *ALL_TOPICS)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps per partition. Transactions leave short gaps; data loss leaves long ones."""
    return delivery_checks.summarise_offset_gaps(
        _read_topic_union(spark, data_dir, *ALL_TOPICS)
    )


def stale_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profile and discount keys where a late record overwrote a newer value or tombstone."""
    return delivery_checks.find_stale_keys(
        _read_topic_union(spark, data_dir, "profile_topic", "discount_topic")
    )


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records resent by producers."""
    return delivery_checks.find_duplicate_records(
        _read_topic_union(spark, data_dir, *ALL_TOPICS)
    )


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate the hot keys of the large keyed topics without counting every key."""
    return delivery_checks.find_hot_keys(
        _read_topic_union(spark, data_dir, *LARGE_KEYED_TOPICS), share
    )


def copartition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users that a partition-local join of orders and profiles would miss."""
    return delivery_checks.find_copartitioning_violations(
        *load_topics(spark, data_dir, "order_topic", "profile_topic")
    )


def partition_count_sizing(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = CANDIDATE_PARTITION_COUNTS,
) -> DataFrame:
    """Estimate each topic's consumer speedup per candidate partition count, given its key skew."""
    return planning.load_by_partition_count(
        _read_topic_union(spark, data_dir, *LARGE_KEYED_TOPICS), counts
    )


def replay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets a consumer should seek to when replaying a topic from a given day."""
    return planning.start_offsets(_read_topic_union(spark, data_dir, *ALL_TOPICS))


def _read_topic_union(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return union_topics({name: load_topic(spark, data_dir, name) for name in names})
