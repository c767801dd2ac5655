"""Kafka source and sink helpers for topics addressed as `kafka://host:port[,host:port]/topic`.

Requires Spark's Kafka connector (`spark-sql-kafka-0-10`) on the classpath. Pass connector options
in the query string: `kafka://broker:9093/payments?kafka.security.protocol=SSL`.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import LOG_ORDER


def is_kafka(location: str) -> bool:
    return urlsplit(location).scheme == "kafka"


def reader_options(location: str) -> dict[str, str]:
    """Return options to read a topic from the earliest offset, skipping aborted transactions."""
    servers, topic, extra_options = _parse_location(location)
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.isolation.level": "read_committed",
        "subscribe": topic,
        "startingOffsets": "earliest",
        **extra_options,
    }


def writer_options(location: str) -> dict[str, str]:
    """Return options to write to a topic with an idempotent producer."""
    servers, topic, extra_options = _parse_location(location)
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.enable.idempotence": "true",
        "topic": topic,
        **extra_options,
    }


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the envelope schema, decoding keys and values as UTF-8."""
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def to_kafka(
    records: DataFrame, *, changelog: bool = False, ordered: bool = True
) -> DataFrame:
    """Convert a batch of records to Kafka sink rows. Kafka assigns partition, offset and timestamp.

    With `changelog`, only the latest record per key is sent. Otherwise, if `ordered` is set, a
    single task sends all records for a key in log order. With neither, there is no shuffle.
    """
    if changelog:
        latest_value = F.max_by("msg_value", F.struct(*LOG_ORDER)).alias("msg_value")
        records = (
            records.where(F.isnotnull("msg_key")).groupBy("msg_key").agg(latest_value)
        )
    elif ordered:
        partition_key = F.coalesce("msg_key", F.col("msg_offset").cast("string"))
        records = records.repartition(partition_key).sortWithinPartitions(*LOG_ORDER)
    return records.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def _parse_location(location: str) -> tuple[str, str, dict[str, str]]:
    url = urlsplit(location)
    topic = url.path.strip("/")
    if not (is_kafka(location) and url.netloc and topic):
        raise ValueError("A Kafka location has the form kafka://host:port/topic")
    return url.netloc, topic, dict(parse_qsl(url.query))
