"""Payload validation and schema profiling for JSON topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_COLUMNS, POSITION_COLUMNS
from topicworks.functions.json_codec import PayloadSchema, json_members, json_type
from topicworks.operators.decode import decode_lenient, decode_valid
from topicworks.sources.topics import keyed


def find_dead_letters(
    records: DataFrame, schema: PayloadSchema, *, null_deletes: bool = False
) -> DataFrame:
    """Return records with an invalid payload or a null key, along with the rejection `reason`.

    Set `null_deletes` for changelog topics, where a keyed null value is a valid tombstone.
    """
    key, value = F.col("msg_key"), F.col("msg_value")
    if null_deletes:
        records = records.where(key.isNull() | value.isNotNull())
    parsed_json = F.try_parse_json(value)
    reason = (
        F.when(F.col("is_valid"), "null_key")
        .when(value.isNull(), "null_value")
        .when(json_members(parsed_json).isNull(), "not_object")
        .when(schema.lacks_field(parsed_json), "missing_field")
        .otherwise("bad_field")
    )
    rejected_records = decode_lenient(records, schema).where(
        ~F.col("is_valid") | key.isNull()
    )
    return rejected_records.select(*ENVELOPE_COLUMNS, reason.alias("reason"))


def find_key_mismatches(
    records: DataFrame, schema: PayloadSchema, id_column: str
) -> DataFrame:
    """Find valid records whose key differs from the ID in their payload.

    `spelling_only` is true when the two differ only in case or surrounding spaces.
    """
    key = F.col("msg_key")
    payload_id = F.col(id_column)
    is_normalized_match = F.trim(F.lower(key)) == F.trim(F.lower(payload_id))
    return (
        decode_valid(keyed(records), schema)
        .where(key != payload_id)
        .withColumns({"payload_id": payload_id, "spelling_only": is_normalized_match})
        .select(*POSITION_COLUMNS, key, "payload_id", "spelling_only")
    )


def field_usage(records: DataFrame, schema: PayloadSchema) -> DataFrame:
    """Count records per top-level field and JSON type, with first-seen and last-seen timestamps."""
    fields = F.explode(json_members(F.try_parse_json("msg_value"))).alias(
        "field_name", "value"
    )
    return (
        records.select("msg_ts", fields)
        .groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
        .withColumn("declared", F.col("field_name").isin(schema.names))
    )
