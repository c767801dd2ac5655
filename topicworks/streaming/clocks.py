"""Job-level watermark: the event time up to which a job's input is considered complete.

Spark's watermark follows the fastest partition and advances after every micro-batch, so batch size
would determine which backlog records are late. This watermark follows the slowest partition and
advances only after the job has consumed all the input available at the start of a pass.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.functions.clock import duration_to_millis
from topicworks.settings import IDLE_SECONDS
from topicworks.sources.stored import BatchLog, MergedTable

WATERMARK_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_ts timestamp"
)

# Sentinel watermark for an input with no records yet, in epoch milliseconds before any event time.
NOT_STARTED = -(2**52)


class JobWatermark:
    """A monotonic watermark that tracks the event time every partition has reached.

    The watermark starts once records have arrived from `topics` topics with `partitions` partitions
    each. It does not wait for a partition idle for more than `idleSeconds` of wall-clock time.
    """

    def __init__(
        self, spark: SparkSession, progress: str, topics: int, partitions: int = 1
    ):
        schema = f"{WATERMARK_SCHEMA}, first_heard bigint, last_heard bigint"
        self._newest = MergedTable(
            spark, f"{progress}/clocks", schema, _latest_per_partition
        )
        self._readings = BatchLog(spark, f"{progress}/time", "epoch_millis bigint")
        self._topics = topics
        self._partitions = topics * partitions
        self._patience = duration_to_millis(timedelta(seconds=IDLE_SECONDS.get(spark)))

    def note(self, records: DataFrame, batch_id: int) -> None:
        """Update per-partition state from a micro-batch of raw records with a `topic` column."""
        now_ms = F.unix_millis(F.current_timestamp())
        self._newest.apply(
            records.withColumns({"first_heard": now_ms, "last_heard": now_ms}), batch_id
        )

    def partitions(self, before: int) -> DataFrame:
        """Return each partition's maximum offset and timestamp prior to batch `before`."""
        return self._newest.read(before).drop("first_heard", "last_heard")

    def advance(self) -> None:
        """End a pass and commit its watermark. The pass ID is the ID of the next micro-batch."""
        pass_id = self._newest.changes.next_batch_id()
        if pass_id and not self._readings.batch(pass_id).exists():
            watermark = (
                F.lit(max(self.time(), self._slowest()))
                .cast("bigint")
                .alias("epoch_millis")
            )
            watermark_df = self._readings.folder.spark.range(1, numPartitions=1).select(
                watermark
            )
            self._readings.append(watermark_df, pass_id)

    def passes(self) -> list[int]:
        """Return the IDs of completed passes, preceded by 0 for the start of the job."""
        return [0, *self._readings.batch_ids()]

    def time(self, after_pass: int | None = None) -> int:
        """Return the watermark in epoch milliseconds after the given pass (default: the latest)."""
        pass_id = self.passes()[-1] if after_pass is None else after_pass
        return self._readings.read([pass_id]).first()[0] if pass_id else NOT_STARTED

    def _slowest(self) -> int:
        # Safe to collect: one row per partition of the input topics.
        partition_states = (
            self._newest.read().withColumn("msg_ts", F.unix_millis("msg_ts")).collect()
        )
        idle_cutoff = max(row.last_heard for row in partition_states) - self._patience
        seen_topics = {row.topic for row in partition_states}
        has_missing_inputs = (
            len(seen_topics) < self._topics or len(partition_states) < self._partitions
        )
        if (
            has_missing_inputs
            and min(row.first_heard for row in partition_states) > idle_cutoff
        ):
            return NOT_STARTED
        return min(
            row.msg_ts for row in partition_states if row.last_heard >= idle_cutoff
        )


def _latest_per_partition(records: DataFrame) -> DataFrame:
    max_exprs = [
        F.max(name).alias(name) for name in ("msg_offset", "msg_ts", "last_heard")
    ]
    return records.groupBy("topic", "msg_partition").agg(
        *max_exprs, F.min("first_heard").alias("first_heard")
    )
