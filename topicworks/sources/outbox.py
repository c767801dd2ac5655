"""Idempotent publishing of table rows to a topic."""

from pyspark.sql import Column, DataFrame

from topicworks.envelope import ENVELOPE_SCHEMA
from topicworks.functions.json_codec import PayloadSchema
from topicworks.operators.records import encode_records
from topicworks.sources.stored import BatchLog


def publish(
    df: DataFrame,
    payload_schema: PayloadSchema,
    topic: str,
    *,
    sequence: str,
    key: Column,
    time: Column,
) -> DataFrame:
    """Append unpublished rows to a topic directory and return the full topic.

    Rows are deduplicated on the `sequence` column. Rows that would produce an invalid payload are
    written to `<topic>-rejected`.
    """
    spark = df.sparkSession
    valid_df = df.where(payload_schema.is_complete()).dropDuplicates([sequence])
    rejected_df = df.where(~payload_schema.is_complete()).dropDuplicates([sequence])
    BatchLog(spark, f"{topic}-rejected", df.schema).append_unseen(
        rejected_df, [sequence]
    )

    topic_log = BatchLog(spark, topic, ENVELOPE_SCHEMA)
    records = encode_records(
        valid_df, payload_schema, sequence=sequence, key=key, time=time
    )
    topic_log.append_unseen(records, ["msg_offset"])
    return topic_log.read()
