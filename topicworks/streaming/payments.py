"""Streaming jobs over payment reports: deduplication and payment timeout detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_SCHEMA, LOG_ORDER
from topicworks.functions.clock import (
    GRACE_PERIOD,
    timestamp_literal,
    interval_literal,
    duration_to_millis,
)
from topicworks.operators.decode import decode_valid
from topicworks.payloads import PAYMENT
from topicworks.plans.orders.matching import (
    PAYMENT_WINDOW,
    join_time_range_filter,
    mark_paid,
)
from topicworks.plans.orders.records import paid_reports, valid_orders
from topicworks.sources.stored import BatchLog, MergedTable
from topicworks.sources.topics import keyed, stream_topic, stream_topics
from topicworks.streaming.clocks import JobWatermark
from topicworks.streaming.deferred import JoinSpec, deferred_join
from topicworks.streaming.job import StreamJob, foreach_batch
from topicworks.streaming.sinks import get_late_records_log

CLEAN_PAYMENTS = "clean-payments"
PAYMENT_TIMEOUTS_TOPIC = "payment-timeouts"
TIMEOUT_SCHEMA = (
    "msg_partition int, msg_offset bigint, order_id string, user_id string, amount double, "
    "deadline_ts timestamp"
)

# Deduplication key for payment reports.
_REPORT_KEY_COLUMNS = ["msg_key", "msg_ts", "status"]
_SEEN_REPORTS_SCHEMA = f"{ENVELOPE_SCHEMA}, status string"


def stream_clean_payments(
    spark: SparkSession,
    *,
    payments: str,
    output: str,
    progress: str,
    grace: timedelta = GRACE_PERIOD,
) -> StreamJob:
    """Append each distinct report, by key, time and status, once to `<output>/clean-payments`.

    A report is forgotten once it is more than `grace` behind the slowest partition. A record that
    arrives as late as that may be a copy or not, and goes to `<output>/clean-payments-too-late`.
    """
    output_log = BatchLog(spark, f"{output}/{CLEAN_PAYMENTS}", ENVELOPE_SCHEMA)
    late_log = get_late_records_log(spark, f"{output}/{CLEAN_PAYMENTS}-too-late")
    seen_table = MergedTable(
        spark, f"{progress}/seen", _SEEN_REPORTS_SCHEMA, key="msg_key"
    )
    watermark = JobWatermark(spark, progress, topics=1)

    def deduplicate(batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = F.col("msg_ts") >= timestamp_literal(
            watermark.time() - duration_to_millis(grace)
        )
        late_log.append(batch_df.where(~is_on_time), batch_id)
        watermark.note(batch_df, batch_id)
        seen_reports = seen_table.look_up(batch_df, before=batch_id)
        new_reports = _deduplicate_reports(batch_df.where(is_on_time)).join(
            seen_reports, _REPORT_KEY_COLUMNS, "left_anti"
        )
        seen_table.apply(
            new_reports, batch_id, retain=lambda reports: reports.where(is_on_time)
        )
        output_log.append(seen_table.changes.read([batch_id]), batch_id)

    writer = foreach_batch(
        stream_topics(spark, payments=payments), deduplicate, cache=True
    )
    return StreamJob(spark, progress, {"deduplicate": writer}, settle=watermark.advance)


def stream_payment_timeouts(
    spark: SparkSession,
    *,
    orders: str,
    payments: str,
    output: str,
    progress: str,
    grace: timedelta = GRACE_PERIOD,
) -> StreamJob:
    """Append each order with no PAID report within five minutes to `<output>/payment-timeouts`.

    An order is judged once the grace has passed after its deadline. Reports of every status move
    time on, so timeouts keep coming when every payment fails.
    """
    spec = JoinSpec(
        key="order_id",
        read_facts=lambda records: valid_orders(records).drop("msg_key", "products"),
        read_context=lambda records: paid_reports(keyed(records)).drop("status"),
        reach=PAYMENT_WINDOW,
        decide=_find_timed_out_orders,
    )
    return deferred_join(
        stream_topic(spark, orders),
        stream_topic(spark, payments),
        spec,
        output=BatchLog(spark, f"{output}/{PAYMENT_TIMEOUTS_TOPIC}", TIMEOUT_SCHEMA),
        progress=progress,
        grace=grace,
    )


def _deduplicate_reports(records: DataFrame) -> DataFrame:
    """Keep the first record of each report, using an aggregation to reduce duplicates map-side."""
    first_record = F.min(F.struct(*LOG_ORDER, "msg_value")).alias("first")
    reports = decode_valid(keyed(records), PAYMENT)
    return (
        reports.groupBy(_REPORT_KEY_COLUMNS)
        .agg(first_record)
        .select(*_REPORT_KEY_COLUMNS, "first.*")
    )


def _find_timed_out_orders(orders: DataFrame, paid: DataFrame) -> DataFrame:
    flagged_orders = mark_paid(orders, paid.where(join_time_range_filter(orders)))
    deadline = F.col("msg_ts") + interval_literal(PAYMENT_WINDOW)
    return flagged_orders.where(~F.col("paid")).withColumn("deadline_ts", deadline)
