"""Decode and validate movements. The account is the record key, regardless of the payload user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.functions.text import format_number_string
from topicworks.operators.decode import (
    decode_lenient,
    decode_valid,
    decode_error_message,
)
from topicworks.operators.lookup import lookup_join
from topicworks.payloads import MOVEMENT
from topicworks.sources.scratch import materialize
from topicworks.sources.topics import keyed


def valid_movements(records: DataFrame) -> DataFrame:
    """Decode records with a key and a valid payload into typed movements."""
    return as_movements(decode_valid(keyed(records), MOVEMENT))


def as_movements(decoded: DataFrame) -> DataFrame:
    """Drop the raw payload from decoded records and rename the key to `account`."""
    return decoded.select(
        *POSITION_COLUMNS,
        "msg_ts",
        F.col("msg_key").alias("account"),
        *MOVEMENT.columns
    )


def with_receipt(movements: DataFrame) -> DataFrame:
    """Add `receipt`, a human-readable message for each movement."""
    message = F.concat(
        F.lit("Received record for user "),
        "user_id",
        F.lit(" with balance "),
        format_number_string(F.col("movement")),
    )
    return movements.withColumn("receipt", message)


def validation_report(records: DataFrame) -> DataFrame:
    """Report each partition's first invalid offset, its error and the record count before it."""
    error = F.struct(
        F.col("msg_offset").alias("first_bad_offset"),
        decode_error_message().alias("message"),
    )
    # Pre-aggregate valid records to one row per partition before finding the earliest error.
    partition_stats = materialize(
        decode_lenient(records, MOVEMENT)
        .groupBy("msg_partition", F.when(~F.col("is_valid"), error).alias("fault"))
        .count()
        .groupBy("msg_partition")
        .agg(
            F.sum("count").alias("records"),
            F.count("fault").alias("invalid_records"),
            F.min("fault").alias("first"),
        )
    )
    # The second pass reads only positions, to compare them with the offset found above.
    first_bad_offsets = partition_stats.select(
        "msg_partition", "first.first_bad_offset"
    )
    is_before_error = F.coalesce(
        F.col("msg_offset") < F.col("first_bad_offset"), F.lit(True)
    )
    consumed = (
        lookup_join(
            records.select(*POSITION_COLUMNS), first_bad_offsets, "msg_partition"
        )
        .groupBy("msg_partition", "first_bad_offset")
        .agg(F.count_if(is_before_error).alias("records_before"))
    )
    return (
        partition_stats.join(consumed, "msg_partition")
        .select("*", "first.message")
        .drop("first")
    )
