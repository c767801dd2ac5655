"""Replay stored topics to a streaming job in batches, to simulate a restart or a table change."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.sources.stored import BatchLog


class Replay:
    """Copies stored records, unchanged, into topic directories one batch at a time.

    `batches_by_topic` maps each topic name to its batches. All topics need the same batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        batches_by_topic: Mapping[str, Sequence[DataFrame]],
    ):
        self.locations = {name: f"{base_dir}/{name}" for name in batches_by_topic}
        self._logs = [
            BatchLog(spark, path, batches_by_topic[name][0].schema)
            for name, path in self.locations.items()
        ]
        self._deliveries = list(zip(*batches_by_topic.values(), strict=True))

    def deliveries(self) -> Iterator[int]:
        """Write each batch in order, yielding its ID once it is committed for every topic."""
        for batch_id, topic_batches in enumerate(self._deliveries):
            for topic_log, records in zip(self._logs, topic_batches, strict=True):
                topic_log.append(records, batch_id)
            yield batch_id


def split_by_offset(records: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a topic into batches that cover consecutive offset ranges of each partition."""
    offset_ranges = records.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("_first"), F.max("msg_offset").alias("_last")
    )
    batch_index = _part_index(
        F.col("msg_offset"), F.col("_first"), F.col("_last"), num_batches
    )
    # Safe to collect and broadcast: one row per topic partition, regardless of record count.
    collected_ranges = records.sparkSession.createDataFrame(offset_ranges.toArrow())
    joined_df = records.join(F.broadcast(collected_ranges), "msg_partition")
    return [
        joined_df.where(batch_index == i).select(*records.columns)
        for i in range(num_batches)
    ]


def split_by_time(
    topics: Mapping[str, DataFrame],
    reference_df: DataFrame,
    num_batches: int,
    by: str = "msg_ts",
) -> dict[str, list[DataFrame]]:
    """Split topics into time-aligned batches that evenly divide the time range of `reference_df`."""
    timestamp_ms = F.unix_millis(by)
    min_ms, max_ms = reference_df.agg(
        F.zeroifnull(F.min(timestamp_ms)), F.zeroifnull(F.max(timestamp_ms))
    ).first()
    batch_index = _part_index(timestamp_ms, F.lit(min_ms), F.lit(max_ms), num_batches)
    return {
        name: [records.where(batch_index == i) for i in range(num_batches)]
        for name, records in topics.items()
    }


def _part_index(
    value: Column, min_value: Column, max_value: Column, num_batches: int
) -> Column:
    fraction = (value - min_value) / (max_value - min_value + 1)
    return F.greatest(
        F.lit(0), F.least(F.lit(num_batches - 1), F.floor(fraction * num_batches))
    )
