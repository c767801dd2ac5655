"""Decode raw records into typed rows, with several ways to handle invalid payloads.

Decoding needs no shuffle, and everything except `split_invalid` supports streaming DataFrames.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.functions.json_codec import NUMBER, Field, PayloadSchema, json_members
from topicworks.sources.scratch import cached


def decode_lenient(records: DataFrame, payload: PayloadSchema) -> DataFrame:
    """Add `is_valid` and the payload columns, which are all null for invalid records."""
    return (
        _with_parsed_fields(records, payload)
        .withColumn("is_valid", payload.is_complete())
        .select(
            *records.columns,
            "is_valid",
            *[
                F.when(F.col("is_valid"), F.col(name)).alias(name)
                for name in payload.columns
            ],
        )
    )


def decode_valid(records: DataFrame, payload: PayloadSchema) -> DataFrame:
    """Add the payload columns and drop invalid records."""
    return _with_parsed_fields(records, payload).where(payload.is_complete())


def decode_strict(records: DataFrame, payload: PayloadSchema) -> DataFrame:
    """Add the payload columns; an invalid record fails the job, even if no column is used."""
    return require_decoded(_with_parsed_fields(records, payload), payload.is_complete())


@contextmanager
def split_invalid(
    records: DataFrame, payload: PayloadSchema
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield decoded valid records and raw invalid records from a single pass over the input."""
    raw_if_invalid = F.when(~F.col("is_valid"), F.col("msg_value"))
    with cached(
        decode_lenient(records, payload).withColumn("msg_value", raw_if_invalid)
    ) as df:
        # Rebalance the few invalid records to avoid writing one small file per task.
        invalid = (
            df.where(~F.col("is_valid")).select(*records.columns).hint("rebalance")
        )
        yield df.where("is_valid").drop("is_valid", "msg_value"), invalid


def require_decoded(records: DataFrame, is_valid: Column) -> DataFrame:
    """Fail the job on any invalid record.

    The check is a filter because Spark would prune it if it were an unused column.
    """
    return records.where(
        F.when(is_valid, True).otherwise(F.raise_error(decode_error_message()))
    )


def decode_error_message() -> Column:
    """Build the error message for a record that fails strict decoding."""
    return F.concat(F.lit("Failed to decode: "), F.coalesce("msg_value", F.lit("null")))


def extract_number(
    records: DataFrame, field_name: str, *, strict: bool = False
) -> DataFrame:
    """Extract one top-level numeric field as a column, ignoring other payload fields.

    If extraction fails, `problem` holds the reason: not_object, missing or not_number. With
    `strict`, any such error fails the job.
    """
    field = Field(field_name, field_name, NUMBER)
    document = F.try_parse_json("msg_value")
    decoded = decode_lenient(records, PayloadSchema(field))
    if strict:
        decoded = require_decoded(decoded, F.col("is_valid"))
    error_reason = (
        F.when(F.col("is_valid"), None)
        .when(json_members(document).isNull(), "not_object")
        .when(field.raw(document).isNull(), "missing")
        .otherwise("not_number")
    )
    return decoded.withColumn("problem", error_reason).drop("is_valid")


def _with_parsed_fields(records: DataFrame, payload: PayloadSchema) -> DataFrame:
    # Exploding a one-element array evaluates it once per row. Spark would inline a plain column
    # into every filter that references it, parsing the payload again each time.
    fields = F.inline(F.array(payload.read(F.col("_document"))))
    parsed = records.withColumn("_document", F.try_parse_json("msg_value"))
    return parsed.select(*records.columns, fields)
