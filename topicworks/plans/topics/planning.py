"""Replay and capacity planning metrics over a union of topics with a `topic` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicworks.envelope import partition_for
from topicworks.functions.clock import utc_day
from topicworks.sources.topics import keyed


def start_offsets(records: DataFrame) -> DataFrame:
    """Return, per partition and UTC day, the start offset for replaying that day and all later ones.

    `last_offset` is the offset a consumer must reach to have read all of that day's records.
    """
    newest_first_window = Window.partitionBy("topic", "msg_partition").orderBy(
        F.desc("record_day")
    )
    return (
        records.groupBy("topic", "msg_partition", utc_day("msg_ts").alias("record_day"))
        .agg(
            F.count("*").alias("records"),
            F.min("msg_offset").alias("start_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .withColumn("start_offset", F.min("start_offset").over(newest_first_window))
    )


def load_by_partition_count(
    records: DataFrame, partition_counts: Sequence[int]
) -> DataFrame:
    """Measure the partition skew of each topic's keyed records for each candidate partition count.

    `speedup` is the total record count divided by that of the largest partition: the maximum
    speedup of one consumer per partition over a single consumer.
    """
    max_partition_records = F.max("records")
    return (
        keyed(records)
        .groupBy("topic", "msg_key")
        .agg(F.count("*").alias("records"))
        .withColumn("partitions", F.explode(F.lit(list(partition_counts))))
        .groupBy(
            "topic", "partitions", partition_for(F.col("msg_key"), F.col("partitions"))
        )
        .agg(F.sum("records").alias("records"))
        .groupBy("topic", "partitions")
        .agg(
            F.count("*").alias("used_partitions"),
            max_partition_records.alias("fullest_records"),
            (F.sum("records") / max_partition_records).alias("speedup"),
        )
    )
