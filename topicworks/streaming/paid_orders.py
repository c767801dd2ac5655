"""Streaming jobs that publish discounted orders as their payments arrive.

Each micro-batch first refreshes the profile and discount state tables and looks up only its own
buyers. Its discounted orders and PAID reports are then joined with the buffered records.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_SCHEMA, LOG_ORDER
from topicworks.functions.clock import (
    GRACE_PERIOD,
    timestamp_literal,
    duration_to_millis,
)
from topicworks.operators.tables import last_records, latest
from topicworks.plans.orders.jobs import PAID_ORDERS_TOPIC
from topicworks.plans.orders.matching import (
    PAID_ORDER_SCHEMA,
    with_pair_positions,
    paid_order_records,
)
from topicworks.plans.orders.pricing import apply_discounts
from topicworks.plans.orders.records import paid_reports, valid_orders
from topicworks.sources.scratch import cached
from topicworks.sources.stored import BatchLog, MergedTable
from topicworks.sources.topics import keyed, filter_topic, stream_topic, stream_topics
from topicworks.streaming.clocks import JobWatermark
from topicworks.streaming.job import StreamJob, foreach_batch
from topicworks.streaming.sinks import merge_into_table, get_late_records_log
from topicworks.streaming.waiting import JOIN_BUFFER_SCHEMA, JoinBuffer

_PENDING_ORDER_SCHEMA = (
    f"{JOIN_BUFFER_SCHEMA}, user_id string, products array<string>, amount double"
)


def stream_paid_orders(
    spark: SparkSession,
    *,
    orders: str,
    profiles: str,
    discounts: str,
    payments: str,
    output: str,
    progress: str,
    grace: timedelta = GRACE_PERIOD,
) -> StreamJob:
    """Append discounted orders that are paid within five minutes to `<output>/paid-orders`.

    An order is priced once, by all the profile and discount changes that have arrived by then;
    these never expire. An order or report that is more than `grace` behind the slowest partition
    when it arrives goes to `<output>/paid-orders-too-late`.
    """
    output_log = BatchLog(spark, f"{output}/{PAID_ORDERS_TOPIC}", PAID_ORDER_SCHEMA)
    late_log = get_late_records_log(spark, f"{output}/{PAID_ORDERS_TOPIC}-too-late")
    pricing_state = _PricingState(
        spark, stream_topics(spark, profiles=profiles, discounts=discounts), progress
    )
    join_buffer = JoinBuffer(spark, progress, _PENDING_ORDER_SCHEMA)
    watermark = JobWatermark(spark, progress, topics=2)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        cutoff_ms = watermark.time() - duration_to_millis(grace)
        is_late = F.col("msg_ts") < timestamp_literal(cutoff_ms)
        late_log.append(batch_df.where(is_late), batch_id)
        watermark.note(batch_df, batch_id)
        orders_df, payments_df = (
            filter_topic(batch_df.where(~is_late), t) for t in ("orders", "payments")
        )
        with pricing_state.apply_to(orders_df) as discounted:
            pairs = join_buffer.match(
                discounted, paid_reports(payments_df), batch_id, cutoff_ms
            )
        output_log.append(
            with_pair_positions(paid_order_records(pairs), batch_id), batch_id
        )

    inputs = stream_topics(spark, orders=orders, payments=payments)
    stages = {"match": foreach_batch(inputs, join_batch, cache=True)}
    return StreamJob(spark, progress, stages, settle=watermark.advance)


def paid_order_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table maintained by `stream_paid_order_table`."""

    def merge(df: DataFrame) -> DataFrame:
        latest_record = latest(
            ["msg_partition", "msg_offset", "msg_ts", "msg_value"], LOG_ORDER
        )
        merged = df.groupBy("msg_key").agg(
            latest_record.alias("last"), F.sum("records").alias("records")
        )
        return merged.select("msg_key", "last.*", "records")

    schema = f"{ENVELOPE_SCHEMA}, records bigint"
    return MergedTable(spark, f"{output}/paid-order-table", schema, merge)


def stream_paid_order_table(
    spark: SparkSession, *, paid_orders: str, output: str, progress: str
) -> StreamJob:
    """Upsert the latest paid-orders record for each order into `<output>/paid-order-table`.

    The record with the highest offset is kept, and `records` counts all records seen for the order.
    """
    records = stream_topic(spark, paid_orders).withColumn("records", F.lit(1))
    writer = merge_into_table(records, paid_order_table(spark, output))
    return StreamJob(spark, progress, {"upsert": writer})


class _PricingState:
    """State tables holding each user's full profile history and the current discounts."""

    def __init__(self, spark: SparkSession, changelogs: DataFrame, progress: str):
        profiles_path = f"{progress}/profiles"
        self._profiles = MergedTable(
            spark, profiles_path, ENVELOPE_SCHEMA, keyed, key="msg_key"
        )
        self._discounts = MergedTable(
            spark, f"{progress}/discounts", ENVELOPE_SCHEMA, last_records
        )
        writer = foreach_batch(changelogs, self._store, cache=True)
        self._loader = StreamJob(spark, progress, {"prices": writer})

    @contextmanager
    def apply_to(self, records: DataFrame) -> Iterator[DataFrame]:
        """Load all available pricing updates, then yield discounted orders from the raw records."""
        self._loader.catch_up()
        # Cache the keys: the lookup checks their size and joins them in every action on profiles.
        with cached(records.select("msg_key").distinct()):
            buyer_profiles = self._profiles.look_up(records)
            yield apply_discounts(
                valid_orders(records), buyer_profiles, self._discounts.read()
            )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self._profiles.apply(filter_topic(changes, "profiles"), batch_id)
        self._discounts.apply(filter_topic(changes, "discounts"), batch_id)
