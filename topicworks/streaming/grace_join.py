"""Streaming join of orders and payments with per-partition late record detection.

A record is late if it lags the newest preceding record in its partition by more than the grace
period. This depends only on the log, so replays are deterministic regardless of batch boundaries.
Spark's watermark cannot express this: it is global across partitions, advances only between
batches, and silently drops late rows. The job therefore maintains two state tables of its own:
the maximum event time per partition, and a buffer of records that may still match.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import DEFAULT_PARTITIONS, POSITION_COLUMNS
from topicworks.functions.clock import GRACE_PERIOD, duration_to_millis
from topicworks.operators.lateness import with_lateness
from topicworks.operators.lookup import lookup_join
from topicworks.plans.orders.records import valid_orders, valid_payments
from topicworks.sources.scratch import cached
from topicworks.sources.stored import BatchLog
from topicworks.sources.topics import keyed, filter_topic, stream_topics
from topicworks.streaming.clocks import JobWatermark
from topicworks.streaming.job import StreamJob, foreach_batch
from topicworks.streaming.sinks import get_late_records_log
from topicworks.streaming.waiting import JoinBuffer

PAIRS = "order-payment-pairs"
PAIR_SCHEMA = (
    "order_partition int, order_offset bigint, payment_partition int, payment_offset bigint, "
    "order_id string, status string, joined_ts timestamp"
)
TOO_LATE = "too-late"


def stream_grace_join(
    spark: SparkSession,
    *,
    orders: str,
    payments: str,
    output: str,
    progress: str,
    grace: timedelta = GRACE_PERIOD,
    partitions: int = DEFAULT_PARTITIONS,
) -> StreamJob:
    """Append matches to `<output>/order-payment-pairs` and late records to `<output>/too-late`.

    Each partition must arrive in offset order. `partitions` is the number that each topic has:
    nothing is forgotten until all of them have been heard from, or count as idle.
    """
    pairs_log = BatchLog(spark, f"{output}/{PAIRS}", PAIR_SCHEMA)
    late_log = get_late_records_log(spark, f"{output}/{TOO_LATE}")
    watermark = JobWatermark(spark, progress, topics=2, partitions=partitions)
    join_buffer = JoinBuffer(spark, progress)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_times = watermark.partitions(before=batch_id)
        with cached(
            _find_late_positions(batch_df, partition_times, grace)
        ) as late_positions:
            flagged = lookup_join(
                batch_df, late_positions, ["topic", *POSITION_COLUMNS], "left"
            )
            late_log.append(flagged.where("is_late"), batch_id)
            on_time = flagged.where(F.isnull("is_late"))
            orders_df = valid_orders(filter_topic(on_time, "orders"))
            payments_df = valid_payments(keyed(filter_topic(on_time, "payments")))
            pairs = join_buffer.match(
                orders_df,
                payments_df,
                batch_id,
                watermark.time() - duration_to_millis(grace),
            )
            watermark.note(batch_df, batch_id)
        pairs_log.append(pairs, batch_id)

    inputs = stream_topics(spark, orders=orders, payments=payments)
    stages = {"match": foreach_batch(inputs, join_batch, cache=True)}
    return StreamJob(spark, progress, stages, settle=watermark.advance)


def _find_late_positions(
    records: DataFrame, partition_times: DataFrame, grace: timedelta
) -> DataFrame:
    """Return late records' positions, using stored partition times in place of earlier batches."""
    event_times = records.select(*partition_times.columns).union(partition_times)
    late_records = with_lateness(event_times).where(
        F.col("lateness_ms") > duration_to_millis(grace)
    )
    return late_records.select("topic", *POSITION_COLUMNS, F.lit(True).alias("is_late"))
