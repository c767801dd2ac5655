"""Handle duplicate, late and malformed records that distort published balances and statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_COLUMNS
from topicworks.functions.clock import to_utc_ntz, utc_day
from topicworks.functions.text import digest
from topicworks.operators.decode import decode_lenient, decode_valid
from topicworks.payloads import MOVEMENT
from topicworks.sources.topics import keyed

# A JSON number, and an ISO 8601 timestamp with a T or space separator and an optional UTC offset.
NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?\z"
ZONED_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d{1,9})?)?(Z|[-+]\d\d:\d\d)?\z"
)

# `from_json` parses a single object as a one-element array, and any value as a string.
_LENIENT_SCHEMA = "array<struct<user string, balance string, timestamp string>>"


def measure_duplicate_impact(records: DataFrame) -> DataFrame:
    """Compute the balance before and after deduplication for each account with duplicates."""
    duplicate_count = F.col("copies") - 1
    return (
        decode_valid(keyed(records), MOVEMENT)
        .groupBy(
            F.col("msg_key").alias("account"), "msg_ts", digest("msg_value"), "movement"
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("account")
        .agg(
            F.sum(duplicate_count).alias("resends"),
            F.sum(duplicate_count * F.col("movement")).alias("resent_amount"),
            F.sum(F.col("copies") * F.col("movement")).alias("balance"),
            F.sum("movement").alias("balance_without_resends"),
        )
        .where(F.col("resends") > 0)
    )


def restatements(movements: DataFrame) -> DataFrame:
    """Aggregate movements sent after their booking day ended, per account and booking day."""
    booking_day = F.to_date("booked_at")
    return (
        movements.where(utc_day("msg_ts") > booking_day)
        .groupBy("account", booking_day.alias("booking_day"))
        .agg(
            F.count("*").alias("backdated_movements"),
            F.sum("movement").alias("adjustment"),
            F.max("msg_ts").alias("final_since"),
        )
    )


def repair_records(records: DataFrame) -> DataFrame:
    """Repair and return the invalid records that can be parsed unambiguously as one movement.

    Accepts single quotes, an object wrapped in an array, a quoted amount, and a timestamp with a
    UTC offset or space separator. Nothing is inferred: all fields must be present, and the payload
    user must match the record key. The raw value is preserved in `original_value`.
    """
    invalid = (
        decode_lenient(keyed(records), MOVEMENT)
        .where(~F.col("is_valid"))
        .select(*ENVELOPE_COLUMNS)
    )
    objects = F.from_json("msg_value", _LENIENT_SCHEMA)
    parsed = invalid.select(
        "*", F.inline(F.when(F.size(objects) == 1, objects))
    ).withColumns(
        {
            "user_id": F.col("user"),
            "movement": F.regexp_extract("balance", NUMBER_PATTERN, 0).try_cast(
                "double"
            ),
            "booked_at": _parse_utc_timestamp("timestamp"),
            "original_value": F.col("msg_value"),
        }
    )
    return (
        parsed.where(MOVEMENT.is_complete() & (F.col("user_id") == F.col("msg_key")))
        .withColumn("msg_value", MOVEMENT.encode())
        .select(*ENVELOPE_COLUMNS, "original_value")
    )


def _parse_utc_timestamp(column: str) -> Column:
    prefix, seconds, zone = (
        F.nullif(F.regexp_extract(column, ZONED_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    normalized = F.concat(
        prefix, F.coalesce(seconds, F.lit(":00")), F.coalesce(zone, F.lit("Z"))
    )
    return to_utc_ntz(normalized.try_cast("timestamp"))
