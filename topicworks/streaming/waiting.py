"""Stream-stream join of orders and payment reports, backed by a table of buffered records.

Each micro-batch is joined with batch operators, so adaptive query execution splits a skewed
order id across tasks even if all its records have the same timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.functions.clock import timestamp_literal, interval_literal
from topicworks.plans.orders.matching import (
    PAYMENT_WINDOW,
    join_time_range_filter,
    join_orders_to_payments,
)
from topicworks.sources.scratch import materialize
from topicworks.sources.stored import MergedTable
from topicworks.sources.topics import filter_topic, union_topics
from topicworks.streaming.clocks import WATERMARK_SCHEMA

JOIN_BUFFER_SCHEMA = f"{WATERMARK_SCHEMA}, order_id string, status string"


class JoinBuffer:
    """Buffer of records that may still match. `schema` may include extra order columns."""

    def __init__(
        self, spark: SparkSession, progress: str, schema: str = JOIN_BUFFER_SCHEMA
    ):
        # Split files by topic: both join sides read each batch, and each needs only its own topic.
        location = f"{progress}/waiting"
        self._table = MergedTable(
            spark, location, schema, key="order_id", files_by=["topic"]
        )

    def match(
        self,
        orders: DataFrame,
        payments: DataFrame,
        batch_id: int,
        oldest_admitted: int,
    ) -> DataFrame:
        """Buffer a micro-batch of decoded records and return the newly matched pairs.

        `oldest_admitted` is the watermark in epoch milliseconds. The caller must exclude older
        records from this and all later batches. Buffered records that could only match those
        older records are evicted.
        """
        is_matchable = F.col("msg_ts") >= timestamp_literal(
            oldest_admitted
        ) - interval_literal(PAYMENT_WINDOW)
        self._table.apply(
            union_topics({"orders": orders, "payments": payments}),
            batch_id,
            retain=lambda df: df.where(is_matchable),
        )
        batch_df = self._table.changes.read([batch_id])
        if batch_id == 0:
            return _join_orders_with_payments(batch_df, batch_df)
        same_key_df = self._table.look_up(batch_df, before=batch_id)
        buffered_df = materialize(same_key_df.where(join_time_range_filter(batch_df)))
        return _join_orders_with_payments(
            batch_df, buffered_df.unionByName(batch_df)
        ).unionByName(_join_orders_with_payments(buffered_df, batch_df))


def _join_orders_with_payments(
    order_side_df: DataFrame, payment_side_df: DataFrame
) -> DataFrame:
    reports_df = filter_topic(payment_side_df, "payments").select(
        *POSITION_COLUMNS, "msg_ts", "order_id", "status"
    )
    return join_orders_to_payments(
        filter_topic(order_side_df, "orders").drop("status"), reports_df
    )
