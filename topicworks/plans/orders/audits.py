"""Audits of order-payment matching. Matches are counted without materializing the pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS, TIME_ORDER
from topicworks.functions.clock import duration_to_millis
from topicworks.operators.decode import decode_lenient
from topicworks.operators.intervals import Span, count_in_spans, with_nearest_event_gap
from topicworks.operators.records import first_match
from topicworks.payloads import ORDER
from topicworks.plans.orders.matching import PAYMENT_WINDOW, count_matches
from topicworks.plans.orders.pricing import look_up_discount, look_up_profile
from topicworks.plans.orders.records import METADATA_COLUMNS, is_paid
from topicworks.sources.scratch import materialize


def classify_order_outcomes(
    records: DataFrame, profiles: DataFrame, discounts: DataFrame, payments: DataFrame
) -> DataFrame:
    """Label each raw order record with the first paid-orders check it fails, or `paid` if none."""
    orders = decode_lenient(records, ORDER).select(
        *METADATA_COLUMNS, "is_valid", "order_id"
    )
    pricing_outcome = first_match(
        [
            (~F.col("is_valid"), "invalid"),
            (F.isnull("msg_key"), "null_key"),
            (F.isnull("profile"), "no_profile"),
            (F.isnull("discount"), "no_discount"),
        ],
        "priced",
    )
    enriched = look_up_discount(look_up_profile(orders, profiles), discounts)
    payment_counts = count_in_spans(
        materialize(
            enriched.select(
                *POSITION_COLUMNS,
                "msg_ts",
                "order_id",
                pricing_outcome.alias("pricing"),
            )
        ),
        payments.withColumn("says_paid", is_paid()),
        "order_id",
        reports=Span(),
        paid_ever=Span(flag="says_paid"),
        paid_in_time=Span.around(PAYMENT_WINDOW, "says_paid"),
    )
    is_priced = F.col("pricing") == "priced"
    payment_outcome = first_match(
        [
            (F.col("reports") == 0, "no_payment"),
            (F.col("paid_ever") == 0, "not_paid"),
            (F.col("paid_in_time") == 0, "paid_outside_window"),
        ],
        "paid",
    )
    return payment_counts.select(
        *POSITION_COLUMNS,
        "order_id",
        F.when(is_priced, payment_outcome).otherwise(F.col("pricing")).alias("outcome"),
        F.when(is_priced, F.col("paid_in_time")).otherwise(0).alias("paid_pairs"),
    )


def find_unmatched_payments(paid_reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Return unmatched payment reports with the reason and the time gap to the nearest order."""
    gap = F.col("gap_ms")
    reason = first_match(
        [(F.isnull("order_id"), "null_key"), (gap.isNull(), "unknown_order")],
        "outside_window",
    )
    with_gaps = with_nearest_event_gap(paid_reports, orders, "order_id")
    return with_gaps.where(
        gap.isNull() | (gap > duration_to_millis(PAYMENT_WINDOW))
    ).select(
        *POSITION_COLUMNS,
        F.col("order_id").alias("msg_key"),
        "msg_ts",
        reason.alias("reason"),
        gap.alias("nearest_gap_ms"),
    )


def find_duplicate_paid_orders(
    priced_orders: DataFrame, paid_reports: DataFrame
) -> DataFrame:
    """Return order ids with multiple paid pairs, with their published and deduplicated amounts."""
    orders = materialize(
        priced_orders.select(*POSITION_COLUMNS, "msg_ts", "order_id", "amount")
    )
    payments = materialize(paid_reports.select(*POSITION_COLUMNS, "msg_ts", "order_id"))
    is_matched = F.col("matches") > 0
    duplicate_orders = (
        count_matches(orders, payments)
        .where(is_matched)
        .groupBy("order_id")
        .agg(
            F.sum("matches").alias("paid_pairs"),
            F.count("*").alias("order_records"),
            F.sum(F.col("matches") * F.col("amount")).alias("published_amount"),
            F.max_by("amount", F.struct(*TIME_ORDER)).alias("single_amount"),
        )
        .where(F.col("paid_pairs") > 1)
    )
    payment_counts = (
        count_matches(payments, orders)
        .groupBy("order_id")
        .agg(F.count_if(is_matched).alias("payment_records"))
    )
    return duplicate_orders.join(payment_counts, "order_id").select(
        "order_id",
        "paid_pairs",
        "order_records",
        "payment_records",
        "published_amount",
        "single_amount",
    )
