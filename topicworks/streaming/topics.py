"""Streaming jobs that copy topics without decoding them."""

from pyspark.sql import DataFrame, SparkSession

from topicworks.envelope import ENVELOPE_SCHEMA
from topicworks.functions.clock import utc_day
from topicworks.sources import kafka
from topicworks.sources.topics import stream_topic, union_topics
from topicworks.streaming.job import StreamJob, foreach_batch
from topicworks.streaming.sinks import write_to_parquet

ARCHIVE_DIR = "archive"
ARCHIVE_PARTITION_COLUMNS = ("topic", "record_day")
ARCHIVE_SCHEMA = f"topic string, record_day date, {ENVELOPE_SCHEMA}"


def stream_archive(
    spark: SparkSession, *, orders: str, payments: str, output: str, progress: str
) -> StreamJob:
    """Copy all orders and payments to `<output>/archive`, partitioned by topic and UTC day."""
    records_df = union_topics(
        {
            "order_topic": stream_topic(spark, orders),
            "payment_topic": stream_topic(spark, payments),
        }
    )
    dated_df = records_df.withColumn("record_day", utc_day("msg_ts"))
    # Write one file per partition per micro-batch, not one per task; skewed partitions are split.
    rebalanced_df = dated_df.hint("rebalance", *ARCHIVE_PARTITION_COLUMNS)
    writer = write_to_parquet(
        rebalanced_df, f"{output}/{ARCHIVE_DIR}", partition_by=ARCHIVE_PARTITION_COLUMNS
    )
    return StreamJob(spark, progress, {"copy": writer})


def stream_to_kafka(
    spark: SparkSession,
    *,
    topic: str,
    target: str,
    progress: str,
    changelog: bool = False,
    ordered: bool = True,
) -> StreamJob:
    """Forward a topic folder to `kafka://host:port/topic`, each record at least once.

    Keeping a key's records in order takes one task per key. To spread a busy key, say that the
    topic is a changelog, whose last value per micro-batch is enough, or that it is not ordered.
    """
    options = kafka.writer_options(target)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        kafka_df = kafka.to_kafka(batch_df, changelog=changelog, ordered=ordered)
        kafka_df.write.format("kafka").options(**options).save()

    writer = foreach_batch(stream_topic(spark, topic), write_batch)
    return StreamJob(spark, progress, {"forward": writer})
