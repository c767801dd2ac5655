"""Delivery checks for size, skew, ordering and duplicates. Payloads are not decoded.

Except for `find_copartitioning_violations`, each check takes a union of topics with a `topic` column.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.envelope import LOG_ORDER, POSITION_COLUMNS
from topicworks.functions.clock import duration_to_millis, millis_between
from topicworks.functions.text import digest
from topicworks.operators.lateness import with_lateness
from topicworks.operators.records import first_match
from topicworks.operators.scan import last_value, running_count, running_min, scan
from topicworks.operators.tables import latest
from topicworks.sources.topics import keyed

# Inclusive upper bound of each lateness band.
LATENESS_BANDS = {
    "on_time": timedelta(0),
    "minute": timedelta(minutes=1),
    "five_minutes": timedelta(minutes=5),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}
# Pre-aggregate per-task sketches into this many groups so that no single task reads them all.
SKETCH_GROUPS = 512


def partition_health(records: DataFrame) -> DataFrame:
    """Compute size, offset and timestamp ranges, null counts and key skew per partition."""
    partition_aggregates = [
        F.sum("value_bytes").alias("value_bytes"),
        F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"),
        F.min("min_ts").alias("min_ts"),
        F.max("max_ts").alias("max_ts"),
    ]
    key_stats = records.groupBy("topic", "msg_partition", "msg_key").agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("msg_value")).alias("null_values"),
        F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("value_bytes"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("msg_ts").alias("min_ts"),
        F.max("msg_ts").alias("max_ts"),
    )
    is_keyed = F.col("msg_key").isNotNull()
    return key_stats.groupBy("topic", "msg_partition").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(~is_keyed, F.col("records")).otherwise(0)).alias("null_keys"),
        F.sum("null_values").alias("null_values"),
        F.count("msg_key").alias("distinct_keys"),
        F.max(F.when(is_keyed, F.col("records")).otherwise(0)).alias("top_key_records"),
        *partition_aggregates,
    )


def lateness_bands(records: DataFrame) -> DataFrame:
    """Bucket records by how far they lag the latest event time seen so far in their partition."""
    lateness = F.col("lateness_ms")
    bands = [
        (lateness <= duration_to_millis(limit), name)
        for name, limit in LATENESS_BANDS.items()
    ]
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic"))
    return (
        with_lateness(records.select("topic", *POSITION_COLUMNS, "msg_ts"))
        .groupBy("topic", first_match(bands, "beyond_grace").alias("band"))
        .agg(F.count("*").alias("records"), F.max(lateness).alias("max_lateness_ms"))
        .select("topic", "band", "records", share.alias("share"), "max_lateness_ms")
    )


def summarise_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the gap count, total missing offsets and longest gap for each partition."""
    previous_offset = last_value(F.col("msg_offset"), include_current=False)
    with_previous = scan(
        records.select("topic", *POSITION_COLUMNS),
        ["topic", "msg_partition"],
        ["msg_offset"],
        last=previous_offset,
    )
    gap_size = F.zeroifnull(F.col("msg_offset") - F.col("last") - 1)
    return with_previous.groupBy("topic", "msg_partition").agg(
        F.count("*").alias("records"),
        F.count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
    )


def find_stale_keys(changelogs: DataFrame) -> DataFrame:
    """Find keys whose latest value in log order differs from their latest value by event time."""
    columns = ["msg_value", "msg_ts"]
    return (
        keyed(changelogs)
        .groupBy("topic", "msg_key")
        .agg(
            latest(columns, LOG_ORDER).alias("held"),
            latest(columns, ["msg_ts", *LOG_ORDER]).alias("newest"),
        )
        .select(
            "topic",
            "msg_key",
            F.col("held.msg_value").alias("table_value"),
            F.col("newest.msg_value").alias("newest_value"),
            millis_between("held.msg_ts", "newest.msg_ts").alias("behind_ms"),
        )
        .where(~F.col("table_value").eqNullSafe(F.col("newest_value")))
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """Find duplicates by key, value and timestamp, with the original's partition and offset."""
    hashed_records = records.select(
        "topic",
        *POSITION_COLUMNS,
        "msg_ts",
        "msg_key",
        digest("msg_value").alias("digest"),
    )
    numbered_records = scan(
        hashed_records,
        ["msg_ts", "topic", "msg_key", "digest"],
        LOG_ORDER,
        copy_number=running_count(),
        original=running_min(F.struct(*LOG_ORDER)),
    )
    return numbered_records.where(F.col("copy_number") > 1).select(
        "topic",
        *POSITION_COLUMNS,
        "msg_key",
        F.col("original.msg_partition").alias("original_partition"),
        F.col("original.msg_offset").alias("original_offset"),
        "copy_number",
    )


def find_hot_keys(records: DataFrame, min_share: float) -> DataFrame:
    """Find all keys with at least `min_share` of a topic's keyed records, and none below half that.

    Each task builds one frequent-items sketch per topic. With m counters, the error is below 3.5/m
    of the record count, which here is under a tenth of `min_share`. The cutoff is midway between
    `min_share / 2` and `min_share`.
    """
    num_counters = F.lit(round(60 / min_share))
    max_keys = F.lit(round(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("msg_key"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_keys = F.call_function("approx_top_k_estimate", merged_sketch, max_keys)
    return (
        keyed(records)
        .select(
            "topic", "msg_key", (F.spark_partition_id() % SKETCH_GROUPS).alias("group")
        )
        .groupBy("topic", "group")
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
        .groupBy("topic")
        .agg(F.sum("records").alias("keyed_records"), top_keys.alias("top"))
        .select(
            "topic",
            "keyed_records",
            F.inline("top").alias("msg_key", "records_estimate"),
        )
        .where(F.col("records_estimate") >= F.col("keyed_records") * (0.75 * min_share))
        .select("topic", "msg_key", "keyed_records", "records_estimate")
    )


def find_copartitioning_violations(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Find users whose orders and profile changes span more than one partition."""
    tagged_records = orders.withColumn("is_order", F.lit(True)).union(
        profiles.withColumn("is_order", F.lit(False))
    )
    key_partition_stats = (
        keyed(tagged_records)
        .groupBy("msg_key", "msg_partition")
        .agg(
            F.count_if("is_order").alias("orders"),
            (~F.bool_and("is_order")).alias("profiled"),
        )
    )
    return (
        key_partition_stats.groupBy("msg_key")
        .agg(
            _partitions_where(F.col("orders") > 0).alias("order_partitions"),
            _partitions_where(F.col("profiled")).alias("profile_partitions"),
            F.sum("orders").alias("order_records"),
            F.sum(F.when(F.col("profiled"), 0).otherwise(F.col("orders"))).alias(
                "stray_orders"
            ),
            F.count("*").alias("partitions"),
        )
        .where(F.col("partitions") > 1)
        .drop("partitions")
    )


def _partitions_where(condition: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.col("msg_partition"))))
