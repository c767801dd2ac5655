"""Match decoded orders to payment reports by order id and event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, TIME_ORDER
from topicworks.functions.clock import (
    timestamp_literal,
    interval_literal,
    duration_to_millis,
)
from topicworks.operators.decode import decode_strict
from topicworks.operators.intervals import (
    Span,
    count_in_spans,
    interval_join,
    with_nearest_event_gap,
)
from topicworks.operators.records import with_positions
from topicworks.operators.tables import latest_by_key
from topicworks.payloads import ORDER

# A payment matches an order if it occurs at most this long before or after it.
PAYMENT_WINDOW = timedelta(minutes=5)

PAIR_POSITION = (
    "order_partition",
    "order_offset",
    "payment_partition",
    "payment_offset",
)
PAID_ORDER_SCHEMA = (
    f"{ENVELOPE_SCHEMA}, "
    "order_partition int, order_offset bigint, payment_partition int, payment_offset bigint"
)

# Sort by the order's timestamp, partition and offset, then by the payment's.
_PAIR_ORDER = ("order_ts", *PAIR_POSITION[:2], "payment_ts", *PAIR_POSITION[2:])


def join_orders_to_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Interval-join orders to payments within the window; `joined_ts` is the later timestamp."""
    sides = _prefix_envelope_columns(orders, "order"), _prefix_envelope_columns(
        payments, "payment"
    )
    pairs = interval_join(*sides, "order_id", "order_ts", "payment_ts", PAYMENT_WINDOW)
    return pairs.withColumn("joined_ts", F.greatest("order_ts", "payment_ts"))


def join_time_range_filter(records: DataFrame) -> Column:
    """Build a predicate for timestamps that could match `records`; literals allow file skipping."""
    event_time = F.col("msg_ts")
    window = interval_literal(PAYMENT_WINDOW)
    min_ms, max_ms = records.agg(
        F.unix_millis(F.min(event_time)), F.unix_millis(F.max(event_time))
    ).first()
    return event_time.between(
        timestamp_literal(min_ms) - window, timestamp_literal(max_ms) + window
    )


def pairs_to_records(pairs: DataFrame, value: Column) -> DataFrame:
    """Convert pairs to records keyed by order id, without assigning partitions or offsets."""
    return pairs.select(
        *_PAIR_ORDER,
        F.col("joined_ts").alias("msg_ts"),
        F.col("order_id").alias("msg_key"),
        value.alias("msg_value"),
    )


def paid_order_records(pairs: DataFrame) -> DataFrame:
    """Build one paid-orders record per order-payment pair, with the order encoded as JSON."""
    return pairs_to_records(pairs, ORDER.encode())


def with_pair_positions(records: DataFrame, batch_id: int = 0) -> DataFrame:
    """Assign offsets to a batch of pair records, ascending by order time, then payment time."""
    return with_positions(records, _PAIR_ORDER, batch_id).select(
        *ENVELOPE_COLUMNS, *PAIR_POSITION
    )


def decode_paid_orders(records: DataFrame) -> DataFrame:
    """Decode records from the paid-orders topic into typed rows."""
    return decode_strict(records, ORDER).select(
        *PAIR_POSITION, *ORDER.columns, F.col("msg_ts").alias("paid_ts")
    )


def count_matches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add `matches`, the number of `right` rows with the same order id within the window."""
    return count_in_spans(left, right, "order_id", matches=Span.around(PAYMENT_WINDOW))


def mark_paid(orders: DataFrame, paid_reports: DataFrame) -> DataFrame:
    """Add a `paid` flag indicating whether any PAID report falls within the order's window."""
    is_in_window = F.coalesce(
        F.col("gap_ms") <= duration_to_millis(PAYMENT_WINDOW), F.lit(False)
    )
    return (
        with_nearest_event_gap(orders, paid_reports, "order_id")
        .withColumn("paid", is_in_window)
        .drop("gap_ms")
    )


def last_paid_versions(orders: DataFrame, paid_reports: DataFrame) -> DataFrame:
    """Return the latest version of each order that was paid on time, to avoid double counting."""
    paid_orders = mark_paid(orders, paid_reports).where("paid").drop("paid")
    return latest_by_key(paid_orders, "order_id", TIME_ORDER)


def _prefix_envelope_columns(records: DataFrame, prefix: str) -> DataFrame:
    return records.withColumnsRenamed(
        {
            f"msg_{suffix}": f"{prefix}_{suffix}"
            for suffix in ("partition", "offset", "ts")
        }
    )
