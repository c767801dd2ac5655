"""Order and payment queries over a data directory."""

from collections.abc import Sequence
from datetime import UTC, datetime
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS, TIME_ORDER
from topicworks.functions.clock import millis_between
from topicworks.operators.decode import decode_lenient, decode_strict
from topicworks.operators.itemsets import find_frequent_itemsets
from topicworks.operators.tables import latest_by_key
from topicworks.payloads import ORDER
from topicworks.plans.orders import (
    audits,
    changes,
    jobs,
    likelihood,
    matching,
    pricing,
    records,
    reports,
    sizing,
)
from topicworks.sources.scratch import scratch_folder
from topicworks.sources.topics import keyed, table_path, load_topic, load_topics

# Models are trained on orders before this cutoff and evaluated on the rest.
TRAINING_END = datetime(2025, 3, 24, tzinfo=UTC)
CANDIDATE_WINDOW_SECONDS = (30, 60, 300, 900, 3600, 86400)
CANDIDATE_GRACE_SECONDS = (0, 300, 3600, 21600, 86400, 604800)


def decode_orders_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every order record; malformed payloads produce nulls instead of failing the query."""
    decoded = decode_lenient(load_topic(spark, data_dir, "order_topic"), ORDER)
    return decoded.select(*records.METADATA_COLUMNS, "is_valid", *ORDER.columns)


def expensive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose pre-discount amount exceeds 1000."""
    return records.filter_expensive_orders(_read_orders(spark, data_dir))


def order_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's product list, preserving the record key."""
    return records.product_lists(_read_orders(spark, data_dir))


def order_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders into one record per product."""
    products = records.explode_products(_read_orders(spark, data_dir))
    return products.select(
        *POSITION_COLUMNS, "product_index", "msg_key", "msg_ts", "product"
    )


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order outbox as JSON records and return them with their decoded fields."""
    published = jobs.publish_order_outbox(
        spark,
        outbox=table_path(data_dir, "order_outbox"),
        output=scratch_folder(spark, "orders"),
    )
    return decode_strict(published, ORDER).select(
        F.col("msg_offset").alias("entry_id"),
        "msg_key",
        "msg_ts",
        "msg_value",
        *ORDER.columns,
    )


def rekey_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the order topic from user to order id, keeping each order's records in sequence."""
    return jobs.rekey_order_topic(
        spark,
        orders=table_path(data_dir, "order_topic"),
        output=scratch_folder(spark, "orders"),
    )


def current_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discount lookup table used to price orders."""
    return pricing.discount_table(load_topic(spark, data_dir, "discount_topic"))


def orders_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders enriched with the user's profile as of order time."""
    profiles = load_topic(spark, data_dir, "profile_topic")
    return pricing.with_profile(_read_orders(spark, data_dir), profiles).select(
        *records.METADATA_COLUMNS, "order_id", "amount", "profile", "profile_ts"
    )


def discounted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with the current discount for the user's profile applied."""
    return _read_priced_orders(spark, data_dir).select(
        *POSITION_COLUMNS,
        "msg_key",
        "order_id",
        "user_id",
        "products",
        "profile",
        "discount",
        "amount",
    )


def discount_replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that a replay would reprice because their discount has since changed."""
    changelogs = load_topics(spark, data_dir, "profile_topic", "discount_topic")
    return pricing.replay_drift(_read_orders(spark, data_dir), *changelogs)


def order_payment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to all its payment reports up to five minutes before or after it."""
    delay = millis_between("order_ts", "payment_ts").alias("delay_ms")
    return matching.join_orders_to_payments(
        _read_orders(spark, data_dir), _read_payments(spark, data_dir)
    ).select(
        *matching.PAIR_POSITION, "order_id", "amount", "status", delay, "joined_ts"
    )


def paid_orders_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the paid-orders topic in one batch run and return its decoded records."""
    published = jobs.backfill_paid_orders(
        spark,
        orders=table_path(data_dir, "order_topic"),
        profiles=table_path(data_dir, "profile_topic"),
        discounts=table_path(data_dir, "discount_topic"),
        payments=table_path(data_dir, "payment_topic"),
        output=scratch_folder(spark, "orders"),
    )
    return matching.decode_paid_orders(published)


def late_arrival_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid orders to add, retract or reprice because records arrived out of order."""
    entities = ("order", "profile", "discount", "payment")
    published = jobs.correct_paid_orders(
        spark,
        **{f"{name}s": table_path(data_dir, f"{name}_topic") for name in entities},
        **{
            f"{name}_arrivals": table_path(data_dir, f"{name}_arrivals")
            for name in entities
        },
        output=scratch_folder(spark, "orders"),
    )
    value = F.inline(F.array(F.from_json("msg_value", jobs.CORRECTION_VALUE)))
    return published.select(
        *matching.PAIR_POSITION, F.col("msg_key").alias("order_id"), value
    )


def order_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each order record did or did not reach the paid-orders topic."""
    topics = load_topics(
        spark, data_dir, "order_topic", "profile_topic", "discount_topic"
    )
    return audits.classify_order_outcomes(*topics, _read_payments(spark, data_dir))


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PAID reports with no matching order within five minutes."""
    return audits.find_unmatched_payments(
        _read_paid_reports(spark, data_dir), _read_orders(spark, data_dir)
    )


def repeated_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders duplicated in the paid-orders topic, with their summed amounts."""
    return audits.find_duplicate_paid_orders(
        _read_priced_orders(spark, data_dir), _read_paid_reports(spark, data_dir)
    )


def join_window_sizing(
    spark: SparkSession,
    data_dir: str,
    seconds: Sequence[int] = CANDIDATE_WINDOW_SECONDS,
) -> DataFrame:
    """Count the orders that would match a payment for each candidate join window."""
    return sizing.matches_by_window(
        _read_orders(spark, data_dir), _read_paid_reports(spark, data_dir), seconds
    )


def grace_period_sizing(
    spark: SparkSession, data_dir: str, seconds: Sequence[int] = CANDIDATE_GRACE_SECONDS
) -> DataFrame:
    """Count the paid pairs a streaming join would drop for each candidate grace period."""
    topics = load_topics(spark, data_dir, "order_topic", "payment_topic")
    return sizing.matches_by_grace(*topics, seconds)


def order_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change to an order's amount or products, with the products added and removed."""
    return changes.find_amendments(_read_orders(spark, data_dir))


def reversed_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders in the paid-orders topic whose latest status is refunded or cancelled."""
    payment_inputs = _read_paid_reports(spark, data_dir), _read_payments(
        spark, data_dir
    )
    return changes.find_reversals(_read_priced_orders(spark, data_dir), *payment_inputs)


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payment status transitions to show where payments stall or regress."""
    return changes.status_transitions(_read_payments(spark, data_dir))


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each order's latest version and latest payment status."""
    return jobs.build_order_status(
        spark,
        orders=table_path(data_dir, "order_topic"),
        payments=table_path(data_dir, "payment_topic"),
        output=scratch_folder(spark, "orders"),
    )


def paid_revenue_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily paid revenue and discount cost per profile, counting each order once."""
    return reports.daily_revenue(
        _read_priced_orders(spark, data_dir), _read_paid_reports(spark, data_dir)
    )


def top_paid_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each day's best-selling products among orders paid on time."""
    return reports.best_sellers(
        keyed(_read_orders(spark, data_dir)), _read_paid_reports(spark, data_dir), top
    )


def payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily median and tail quantiles of the order-to-payment delay."""
    return reports.delay_quantiles(
        _read_orders(spark, data_dir), _read_paid_reports(spark, data_dir)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs and triples in at least five orders, with a minimum support of 1/500."""
    product_lists = _read_orders(spark, data_dir).select(
        "order_id", *TIME_ORDER, "products"
    )
    baskets = latest_by_key(product_lists, "order_id", TIME_ORDER)
    return find_frequent_itemsets(
        baskets, "order_id", "products", min_baskets=5, min_support=Fraction(1, 500)
    )


def payment_likelihood(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the probability of payment within five minutes for orders from `training_end` on.

    The model is trained on earlier orders, saved, and reloaded for scoring.
    """
    profiles = load_topic(spark, data_dir, "profile_topic")
    features = likelihood.order_features(_read_orders(spark, data_dir), profiles)
    examples = likelihood.with_paid_label(features, _read_paid_reports(spark, data_dir))
    is_training = F.col("msg_ts") < training_end
    train_set = examples.where(is_training)
    test_set = examples.where(~is_training)
    if train_set.isEmpty():
        scored = test_set.withColumn("probability", F.lit(0.5))
    else:
        model_path = f"{scratch_folder(spark, 'orders')}/payment-model"
        likelihood.train(train_set).save(model_path)
        scored = likelihood.score(PipelineModel.load(model_path), test_set)
    return scored.select(*POSITION_COLUMNS, "order_id", "paid", "probability")


def product_recommendations(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Recommend five unpurchased products per user, based on orders before `training_end`."""
    return jobs.build_suggestions(
        spark,
        orders=table_path(data_dir, "order_topic"),
        output=scratch_folder(spark, "orders"),
        until=training_end,
    )


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_orders(load_topic(spark, data_dir, "order_topic"))


def _read_priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    changelogs = load_topics(spark, data_dir, "profile_topic", "discount_topic")
    return pricing.apply_discounts(_read_orders(spark, data_dir), *changelogs)


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.valid_payments(keyed(load_topic(spark, data_dir, "payment_topic")))


def _read_paid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.paid_reports(load_topic(spark, data_dir, "payment_topic"))
