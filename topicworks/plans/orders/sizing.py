"""Evaluate candidate window sizes and grace periods for the order-payment join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.operators.decode import decode_lenient
from topicworks.operators.intervals import Span, count_in_spans
from topicworks.operators.lateness import with_lateness
from topicworks.payloads import ORDER, PAYMENT
from topicworks.plans.orders.matching import PAYMENT_WINDOW
from topicworks.plans.orders.records import is_paid
from topicworks.sources.scratch import materialize
from topicworks.sources.topics import filter_topic, union_topics


def matches_by_window(
    orders: DataFrame, paid_reports: DataFrame, window_seconds: Sequence[int]
) -> DataFrame:
    """Count the order-payment pairs and decoded orders that each candidate window would match."""
    spans = {}
    for seconds in window_seconds:
        window = timedelta(seconds=seconds)
        spans[f"within_{seconds}"] = Span.around(window)
        spans[f"early_{seconds}"] = Span(-window, timedelta(milliseconds=-1))
    order_events = orders.select(*POSITION_COLUMNS, "msg_ts", "order_id")
    window_metrics = [
        F.struct(
            F.lit(seconds).alias("window_seconds"),
            _sum_or_zero(F.col(f"within_{seconds}")).alias("pairs"),
            F.count_if(F.col(f"within_{seconds}") > 0).alias("matched_orders"),
            _sum_or_zero(F.col(f"early_{seconds}")).alias("early_pairs"),
            F.count("*").alias("all_orders"),
        )
        for seconds in window_seconds
    ]
    return _aggregate_to_rows(
        count_in_spans(order_events, paid_reports, "order_id", **spans), window_metrics
    )


def matches_by_grace(
    orders: DataFrame, payments: DataFrame, grace_seconds: Sequence[int]
) -> DataFrame:
    """Count the pairs of raw orders and PAID reports that each candidate grace period keeps or drops.

    As in the grace join, a pair is dropped if either record lags its partition's stream time by
    more than the grace period. The paid-orders stream tracks the slowest partition instead, so this
    is an upper bound on what it excludes as late.
    """
    join_inputs = _join_inputs_with_lateness(orders, payments)
    in_grace = {
        seconds: F.col("lateness_ms") <= seconds * 1000 for seconds in grace_seconds
    }
    flags = {f"in_grace_{seconds}": flag for seconds, flag in in_grace.items()}
    pair_counts = count_in_spans(
        filter_topic(join_inputs, "orders"),
        filter_topic(join_inputs, "payments").withColumns(flags),
        "order_id",
        pairs=Span.around(PAYMENT_WINDOW),
        **{f"pairs_{name}": Span.around(PAYMENT_WINDOW, name) for name in flags},
    )

    def build_grace_metrics(seconds: int) -> Column:
        total_pairs = _sum_or_zero(F.col("pairs"))
        in_grace_pairs = _sum_or_zero(
            F.when(in_grace[seconds], F.col(f"pairs_in_grace_{seconds}"))
        )
        return F.struct(
            F.lit(seconds).alias("grace_seconds"),
            in_grace_pairs.alias("kept_pairs"),
            (total_pairs - in_grace_pairs).alias("lost_pairs"),
        )

    return _aggregate_to_rows(
        pair_counts, [build_grace_metrics(seconds) for seconds in grace_seconds]
    )


def _join_inputs_with_lateness(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return valid orders and PAID reports with their lateness.

    Lateness is computed before filtering because the other records also advance stream time.
    """
    order_events = decode_lenient(orders, ORDER).select(
        *POSITION_COLUMNS, "msg_ts", "order_id"
    )
    payment_events = decode_lenient(payments, PAYMENT).select(
        *POSITION_COLUMNS,
        "msg_ts",
        F.when(is_paid(), F.col("msg_key")).alias("order_id"),
    )
    records = materialize(
        union_topics({"orders": order_events, "payments": payment_events})
    )
    return materialize(with_lateness(records).where(F.col("order_id").isNotNull()))


def _sum_or_zero(column: Column) -> Column:
    return F.zeroifnull(F.sum(column))


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in a single pass, and return each as a row."""
    return df.agg(F.array(*aggregates).alias("rows")).select(F.inline("rows"))
