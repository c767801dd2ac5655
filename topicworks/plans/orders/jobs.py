"""Batch jobs that write order topics, tables and models."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import DEFAULT_PARTITIONS, POSITION_COLUMNS
from topicworks.functions.clock import GRACE_PERIOD
from topicworks.operators.decode import decode_valid
from topicworks.operators.records import rekey
from topicworks.payloads import ORDER
from topicworks.plans.orders import likelihood
from topicworks.plans.orders.matching import (
    PAID_ORDER_SCHEMA,
    PAIR_POSITION,
    with_pair_positions,
    paid_order_records,
    pairs_to_records,
    join_orders_to_payments,
)
from topicworks.plans.orders.pricing import apply_discounts
from topicworks.plans.orders.recommendations import recommend_products
from topicworks.plans.orders.reconciliation import compute_corrections
from topicworks.plans.orders.records import paid_reports, valid_orders, valid_payments
from topicworks.plans.orders.reports import order_status
from topicworks.sources.outbox import publish
from topicworks.sources.stored import BatchLog, read_table, write_version
from topicworks.sources.topics import read_topic, with_arrival_time

PAID_ORDERS_TOPIC = "paid-orders"
CORRECTION_VALUE = "published_amount double, correct_amount double, correction string"

OUTBOX_SCHEMA = (
    "entry_id bigint, order_id string, user_id string, products array<string>, amount double, "
    "created_at timestamp"
)


def backfill_paid_orders(
    spark: SparkSession,
    *,
    orders: str,
    profiles: str,
    discounts: str,
    payments: str,
    output: str,
) -> DataFrame:
    """Rebuild `<output>/paid-orders`: the discounted orders paid within five minutes."""
    records = _build_paid_orders(spark, orders, profiles, discounts, payments)
    return write_version(with_pair_positions(records), f"{output}/{PAID_ORDERS_TOPIC}")


def publish_paid_orders(
    spark: SparkSession,
    *,
    orders: str,
    profiles: str,
    discounts: str,
    payments: str,
    output: str,
) -> DataFrame:
    """Append the paid orders that `<output>/paid-orders` lacks. No published record moves."""
    records = _build_paid_orders(spark, orders, profiles, discounts, payments)
    return _publish_new_pairs(records, f"{output}/{PAID_ORDERS_TOPIC}")


def correct_paid_orders(
    spark: SparkSession,
    *,
    orders: str,
    profiles: str,
    discounts: str,
    payments: str,
    order_arrivals: str,
    profile_arrivals: str,
    discount_arrivals: str,
    payment_arrivals: str,
    output: str,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Append late-arrival corrections to `<output>/paid-order-corrections`, once per pair."""
    corrections = compute_corrections(
        with_arrival_time(read_topic(spark, orders), order_arrivals),
        with_arrival_time(read_topic(spark, profiles), profile_arrivals),
        with_arrival_time(read_topic(spark, discounts), discount_arrivals),
        with_arrival_time(read_topic(spark, payments), payment_arrivals),
        grace,
    )
    value = F.struct("published_amount", "correct_amount", "correction")
    records = pairs_to_records(
        corrections, F.to_json(value, {"ignoreNullFields": "false"})
    )
    return _publish_new_pairs(records, f"{output}/paid-order-corrections")


def publish_order_outbox(spark: SparkSession, *, outbox: str, output: str) -> DataFrame:
    """Append unpublished orders to `<output>/orders-by-user`, using `entry_id` as the offset."""
    return publish(
        read_table(spark, outbox, OUTBOX_SCHEMA),
        ORDER,
        f"{output}/orders-by-user",
        sequence="entry_id",
        key=F.col("user_id"),
        time=F.col("created_at"),
    )


def rekey_order_topic(
    spark: SparkSession,
    *,
    orders: str,
    output: str,
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Write the valid orders, keyed by order id, to `<output>/orders-by-id`."""
    records = rekey(
        decode_valid(read_topic(spark, orders), ORDER), F.col("order_id"), partitions
    )
    return write_version(records, f"{output}/orders-by-id")


def build_order_status(
    spark: SparkSession, *, orders: str, payments: str, output: str
) -> DataFrame:
    """Write each order's latest version and payment status to `<output>/order-status`."""
    status = order_status(
        valid_orders(read_topic(spark, orders)),
        valid_payments(read_topic(spark, payments)),
    )
    return write_version(status, f"{output}/order-status")


def build_suggestions(
    spark: SparkSession,
    *,
    orders: str,
    output: str,
    until: datetime | None = None,
    count: int = 5,
) -> DataFrame:
    """Write per-user product recommendations, based on order history, to `<output>/suggestions`."""
    records = read_topic(spark, orders)
    if until is not None:
        records = records.where(F.col("msg_ts") < until)
    return write_version(
        recommend_products(valid_orders(records), count), f"{output}/suggestions"
    )


def train_payment_model(
    spark: SparkSession, *, orders: str, profiles: str, payments: str, model: str
) -> None:
    """Train a model to predict on-time payment and save it to a new directory."""
    features = likelihood.order_features(
        valid_orders(read_topic(spark, orders)), read_topic(spark, profiles)
    )
    examples = likelihood.with_paid_label(
        features, paid_reports(read_topic(spark, payments))
    )
    likelihood.train(examples).save(model)


def score_orders(
    spark: SparkSession, *, orders: str, profiles: str, model: str, output: str
) -> DataFrame:
    """Write on-time payment probabilities from a saved model to `<output>/order-scores`."""
    features = likelihood.order_features(
        valid_orders(read_topic(spark, orders)), read_topic(spark, profiles)
    )
    scores = likelihood.score(PipelineModel.load(model), features)
    columns = (*POSITION_COLUMNS, "order_id", "probability")
    return write_version(scores.select(*columns), f"{output}/order-scores")


def _build_paid_orders(
    spark: SparkSession, orders: str, profiles: str, discounts: str, payments: str
) -> DataFrame:
    changelogs = read_topic(spark, profiles), read_topic(spark, discounts)
    discounted = apply_discounts(valid_orders(read_topic(spark, orders)), *changelogs)
    return paid_order_records(
        join_orders_to_payments(discounted, paid_reports(read_topic(spark, payments)))
    )


def _publish_new_pairs(records: DataFrame, path: str) -> DataFrame:
    topic = BatchLog(records.sparkSession, path, PAID_ORDER_SCHEMA)
    batch_id = topic.next_batch_id()
    new_records = topic.unseen(records, PAIR_POSITION)
    if batch_id == 0 or not new_records.isEmpty():
        topic.append(with_pair_positions(new_records, batch_id), batch_id)
    return topic.read()
