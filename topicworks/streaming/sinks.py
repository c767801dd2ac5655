"""Idempotent sinks that write each micro-batch once, even if Spark replays it after a failure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicworks.envelope import ENVELOPE_SCHEMA
from topicworks.operators.records import with_update_positions, to_text_record
from topicworks.sources.stored import (
    BatchLog,
    MergedTable,
    Transform,
    ensure_append_folder,
)
from topicworks.streaming.job import foreach_batch


def write_to_parquet(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append a stream to a Parquet directory using Spark's file sink and its commit log."""
    path = ensure_append_folder(df.sparkSession, location).location
    return (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )


def merge_into_table(
    df: DataFrame, table: MergedTable, aggregate: Transform = lambda batch_df: batch_df
) -> DataStreamWriter:
    """Merge each micro-batch into a stored table, optionally aggregating it first.

    The table is the only state, so late records are never dropped.
    """
    return foreach_batch(
        df, lambda batch_df, batch_id: table.apply(aggregate(batch_df), batch_id)
    )


def get_late_records_log(spark: SparkSession, location: str) -> BatchLog:
    """Return the log of raw records, with their `topic`, that arrived after the grace period."""
    return BatchLog(spark, location, f"topic string, {ENVELOPE_SCHEMA}")


def write_to_changelog(
    totals_df: DataFrame, location: str, *, key: str, value: str, time: str
) -> DataStreamWriter:
    """Publish each updated total as a text record, once per micro-batch.

    Any other columns of `totals_df` are kept alongside the envelope columns.
    """
    extra_columns = [
        name for name in totals_df.columns if name not in (key, value, time)
    ]

    def to_records(batch_df: DataFrame, batch_id: int) -> DataFrame:
        records_df = batch_df.select(
            *to_text_record(key, value), F.col(time).alias("msg_ts"), *extra_columns
        )
        return with_update_positions(records_df, batch_id)

    log = BatchLog(totals_df.sparkSession, location, to_records(totals_df, 0).schema)
    return totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: append_stateful_batch(
            log, to_records(batch_df, batch_id), batch_id
        )
    )


def append_stateful_batch(log: BatchLog, batch_df: DataFrame, batch_id: int) -> None:
    """Append a stateful query's batch. A replayed batch is still evaluated to commit its state."""
    if not log.append(batch_df, batch_id):
        batch_df.write.format("noop").mode("append").save()
