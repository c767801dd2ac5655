"""Reconcile the output of a live job against the results computed from the complete topics.

All input records have `arrived_ts`, the time at which a consumer could first read them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import LOG_ORDER, POSITION_COLUMNS
from topicworks.functions.clock import duration_to_millis
from topicworks.operators.as_of import as_of_lookup, scan_as_of
from topicworks.operators.decode import decode_lenient
from topicworks.operators.lateness import with_lateness
from topicworks.operators.scan import running_max, scan
from topicworks.payloads import DISCOUNT, ORDER, PAYMENT
from topicworks.plans.orders.matching import join_orders_to_payments
from topicworks.plans.orders.records import is_paid
from topicworks.sources.scratch import materialize
from topicworks.sources.topics import keyed, filter_topic, union_topics

_POSITION_AND_TIME_COLUMNS = (*POSITION_COLUMNS, "msg_ts", "arrived_ts")


def compute_corrections(
    orders: DataFrame,
    profiles: DataFrame,
    discounts: DataFrame,
    payments: DataFrame,
    grace: timedelta,
) -> DataFrame:
    """Return the paid order-payment pairs whose `published_amount` differs from `correct_amount`.

    The published amount uses the changes that had arrived when the order did. It is null if the
    order or payment lagged its partition's stream time by more than `grace`. The correct amount
    uses all changes up to the order's event time, regardless of when they arrived. The `correction`
    column is "add", "withdraw" or "reprice".
    """
    records = _prepare_join_inputs(orders, payments, grace)
    enriched_orders = _with_profiles(
        keyed(filter_topic(records, "orders")), keyed(profiles)
    )
    changes = decode_lenient(keyed(discounts), DISCOUNT).select(
        *_POSITION_AND_TIME_COLUMNS, "msg_key", "discount"
    )
    changes = materialize(changes)
    correctly_priced = _with_price(enriched_orders, changes, "correct")
    priced_orders = _swap_event_and_arrival_time(
        _with_price(
            _swap_event_and_arrival_time(correctly_priced),
            _swap_event_and_arrival_time(changes),
            "published",
        )
    )
    paid_reports = filter_topic(records, "payments").select(
        *POSITION_COLUMNS,
        "msg_ts",
        "order_id",
        F.col("in_grace").alias("report_in_grace"),
    )
    published_amount = F.col("published_amount")
    correct_amount = F.col("correct_amount")
    both_in_grace = F.col("in_grace") & F.col("report_in_grace")
    correction_type = (
        F.when(published_amount.isNull(), "add")
        .when(correct_amount.isNull(), "withdraw")
        .otherwise("reprice")
    )
    return (
        join_orders_to_payments(priced_orders, paid_reports)
        .withColumn("published_amount", F.when(both_in_grace, published_amount))
        .where(~published_amount.eqNullSafe(correct_amount))
        .withColumn("correction", correction_type)
    )


def _prepare_join_inputs(
    orders: DataFrame, payments: DataFrame, grace: timedelta
) -> DataFrame:
    """Return valid orders and PAID reports with an `in_grace` flag.

    Lateness is computed before filtering because the other records also advance stream time.
    """
    order_events = decode_lenient(orders, ORDER).select(
        *_POSITION_AND_TIME_COLUMNS, "order_id", "msg_key", "amount"
    )
    payment_events = decode_lenient(payments, PAYMENT).select(
        *_POSITION_AND_TIME_COLUMNS,
        F.when(is_paid(), F.col("msg_key")).alias("order_id"),
    )
    records = materialize(
        union_topics({"orders": order_events, "payments": payment_events})
    )
    records_with_lateness = with_lateness(records, order=["arrived_ts", "msg_offset"])
    in_grace = F.col("lateness_ms") <= duration_to_millis(grace)
    return materialize(
        records_with_lateness.where(F.isnotnull("order_id")).withColumn(
            "in_grace", in_grace
        )
    )


def _swap_event_and_arrival_time(records: DataFrame) -> DataFrame:
    """Swap `msg_ts` and `arrived_ts` so event-time operators use arrival time. Reapply to undo."""
    return records.withColumns(
        {"msg_ts": F.col("arrived_ts"), "arrived_ts": F.col("msg_ts")}
    )


def _with_profiles(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `correct_profile` as of event time and `published_profile` as of event and arrival time.

    The published profile is nearly always the latest change by the order's event time or the latest
    to have arrived, each found with an as-of scan. Only orders for which neither candidate is
    visible fall back to a join against all of the user's changes.
    """
    change = F.struct("msg_ts", *LOG_ORDER, "arrived_ts", "msg_value").alias("change")
    changes = materialize(
        profiles.select(*_POSITION_AND_TIME_COLUMNS, "msg_key", change)
    )
    latest_change = running_max(F.col("change"))
    as_of_event_time = materialize(
        scan_as_of(orders, changes, "msg_key", sent=latest_change)
    )
    candidates = scan_as_of(
        _swap_event_and_arrival_time(as_of_event_time),
        _swap_event_and_arrival_time(changes),
        "msg_key",
        arrived=latest_change,
    )
    candidates = materialize(_swap_event_and_arrival_time(candidates))

    def change_if_visible(column: str):
        had_arrived = F.col(f"{column}.arrived_ts") <= F.col("arrived_ts")
        return F.when(
            had_arrived & (F.col(f"{column}.msg_ts") <= F.col("msg_ts")), F.col(column)
        )

    visible_change = F.coalesce(change_if_visible("sent"), change_if_visible("arrived"))
    needs_fallback = (
        visible_change.isNull() & F.isnotnull("sent") & F.isnotnull("arrived")
    )
    fallback_matches = (
        candidates.where(needs_fallback)
        .join(changes.select("msg_key", "change"), "msg_key")
        .groupBy(*candidates.columns)
        .agg(F.max(change_if_visible("change")).alias("known"))
    )
    return fallback_matches.unionByName(
        candidates.where(~needs_fallback).withColumn("known", visible_change)
    ).select(
        *orders.columns,
        F.col("sent.msg_value").alias("correct_profile"),
        F.col("known.msg_value").alias("published_profile"),
    )


def _with_price(orders: DataFrame, discounts: DataFrame, prefix: str) -> DataFrame:
    """Add `<prefix>_amount`: the amount minus the last discount in log order as of `msg_ts`."""
    latest_discount = running_max(F.struct(*LOG_ORDER, "discount"))
    effective_discounts = scan(
        discounts, ["msg_key"], ["msg_ts", *LOG_ORDER], last=latest_discount
    ).select(
        *POSITION_COLUMNS,
        "msg_ts",
        F.col("msg_key").alias(f"{prefix}_profile"),
        "last.discount",
    )
    orders_with_discount = as_of_lookup(
        orders, effective_discounts, f"{prefix}_profile", ["discount"]
    )
    return orders_with_discount.withColumn(
        f"{prefix}_amount", F.col("amount") - F.col("discount")
    ).drop("discount")
