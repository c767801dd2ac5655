"""Build topic records by keying rows, encoding payloads and assigning partitions and offsets."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicworks.envelope import (
    DEFAULT_PARTITIONS,
    TIME_ORDER,
    partition_for,
    alias_position_columns,
)
from topicworks.functions.clock import truncate_to_millis
from topicworks.functions.json_codec import PayloadSchema
from topicworks.functions.text import format_number_string
from topicworks.operators.scan import running_count, scan
from topicworks.sources.scratch import materialize

# Each batch written to a topic reserves its own offset range, so offsets are not contiguous.
OFFSETS_PER_BATCH = 1 << 40

_LANES = 1 << 16


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Return the label of the first matching rule, or `default` if none match."""
    return reduce(
        lambda acc, rule: F.when(*rule).otherwise(acc), reversed(rules), F.lit(default)
    )


def encode_records(
    df: DataFrame,
    payload: PayloadSchema,
    *,
    sequence: str,
    key: Column,
    time: Column,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Encode typed rows as topic records without a shuffle.

    Each row's unique `sequence` number becomes its offset. The partition and offset therefore
    depend only on the row, so publish retries produce identical records.
    """
    return df.select(
        partition_for(key, partitions).alias("msg_partition"),
        F.col(sequence).alias("msg_offset"),
        truncate_to_millis(time).alias("msg_ts"),
        key.alias("msg_key"),
        payload.encode().alias("msg_value"),
    )


def to_text_record(key: str, value: str) -> list[Column]:
    """Return string key and value columns for a changelog record with a numeric value."""
    return [
        F.col(key).alias("msg_key"),
        format_number_string(F.col(value)).alias("msg_value"),
    ]


def with_positions(
    records: DataFrame,
    order: Sequence[str],
    batch_id: int = 0,
    partition: Column | None = None,
) -> DataFrame:
    """Assign partitions (by key by default) and per-partition offsets that increase in `order`.

    The ordering must have no ties. Offsets exceed those of all batches with lower IDs, and
    reprocessing a batch produces the same offsets.
    """
    target_partition = (
        partition_for(F.col("msg_key")) if partition is None else partition
    )
    with_partition = materialize(records.withColumn("msg_partition", target_partition))
    numbered = scan(with_partition, ["msg_partition"], order, _place=running_count())
    return numbered.withColumn(
        "msg_offset", _batch_offset(batch_id, F.col("_place"))
    ).drop("_place")


def with_update_positions(records: DataFrame, batch_id: int = 0) -> DataFrame:
    """Like `with_positions`, for one record per key. With no hot keys, one window is enough."""
    bucket = F.pmod(F.xxhash64("msg_key"), F.lit(_LANES))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("msg_key"))
        .cast("bigint")
    )
    return records.withColumns(
        {
            "msg_partition": partition_for(F.col("msg_key")),
            "msg_offset": _batch_offset(batch_id, row_number * _LANES + bucket),
        }
    )


def rekey(
    records: DataFrame, key: Column, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Rekey records for a new topic using a non-null key, with offsets from 0 in time order.

    `source_partition` and `source_offset` preserve each record's original position, and `key_seq`
    is its 1-based sequence number within the new key.
    """
    target = partition_for(key, partitions).alias("_to")
    rekeyed = materialize(
        records.select(*TIME_ORDER, key.alias("msg_key"), "msg_value", target)
    )
    with_key_seq = scan(rekeyed, ["msg_key"], TIME_ORDER, key_seq=running_count())
    return scan(with_key_seq, ["_to"], TIME_ORDER, _place=running_count()).select(
        *alias_position_columns("source"),
        "msg_key",
        "msg_ts",
        "msg_value",
        "key_seq",
        F.col("_to").alias("msg_partition"),
        (F.col("_place") - 1).alias("msg_offset"),
    )


def _batch_offset(batch_id: int, relative_offset: Column) -> Column:
    return relative_offset + batch_id * OFFSETS_PER_BATCH
