"""Envelope columns shared by all topic records, and the offset and timestamp sort orders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ("msg_partition", "msg_offset", "msg_ts", "msg_key", "msg_value")
ENVELOPE_SCHEMA = "msg_partition int, msg_offset bigint, msg_ts timestamp, msg_key string, msg_value string"

# The time each record became visible to consumers, measured on a clock shared by all topics.
ARRIVAL_SCHEMA = "msg_partition int, msg_offset bigint, arrived_ts timestamp"

# Uniquely identifies a record within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
# Arrival order. Only meaningful for a key that stays in one partition.
LOG_ORDER = ("msg_offset", "msg_partition")
# Producer timestamp order, used when rekeying combines records from multiple partitions.
TIME_ORDER = ("msg_ts", "msg_partition", "msg_offset")

DEFAULT_PARTITIONS = 12


def partition_for(
    key: Column, num_partitions: Column | int = DEFAULT_PARTITIONS
) -> Column:
    """Hash a string key to a partition. Topics with equal partition counts are co-partitioned."""
    return F.pmod(F.crc32(key.cast("binary")), F.lit(num_partitions)).cast("int")


def alias_position_columns(prefix: str) -> list[Column]:
    """Alias the partition and offset columns as `<prefix>_partition` and `<prefix>_offset`."""
    return [
        F.col("msg_partition").alias(f"{prefix}_partition"),
        F.col("msg_offset").alias(f"{prefix}_offset"),
    ]


def source_position_columns() -> list[Column]:
    """Alias a derived record's source partition and offset as `msg_partition` and `msg_offset`."""
    return [
        F.col("source_partition").alias("msg_partition"),
        F.col("source_offset").alias("msg_offset"),
    ]
