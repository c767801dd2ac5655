"""Queries that run each streaming job on the topics in a data directory and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.operators.decode import decode_strict
from topicworks.operators.tables import changelog_to_table
from topicworks.payloads import ORDER, PAYMENT
from topicworks.plans.bank import publishing
from topicworks.plans.bank.jobs import BALANCES_TOPIC, decode_balances
from topicworks.plans.colours.jobs import COUNTS_TOPIC, decode_counts
from topicworks.plans.orders.jobs import PAID_ORDERS_TOPIC, publish_paid_orders
from topicworks.plans.orders.matching import PAID_ORDER_SCHEMA, decode_paid_orders
from topicworks.plans.profiles.tables import active_profiles
from topicworks.sources.replay import Replay, split_by_offset, split_by_time
from topicworks.sources.scratch import scratch_folder
from topicworks.sources.stored import read_table
from topicworks.sources.topics import (
    read_topic,
    table_path,
    union_topics,
    with_arrival_time,
)
from topicworks.streaming import (
    bank,
    colours,
    grace_join,
    holdings,
    orders,
    paid_orders,
    payments,
    profiles,
    topics,
)
from topicworks.streaming.job import StreamJob

# Maps each job input to its source table in the data directory.
INPUT_TABLES = {
    "movements": "bank_topic",
    "orders": "order_topic",
    "payments": "payment_topic",
    "profiles": "profile_topic",
    "discounts": "discount_topic",
    "lines": "colour_topic",
}
ARRIVAL_TABLES = {
    "orders": "order_arrivals",
    "payments": "payment_arrivals",
    "profiles": "profile_arrivals",
    "discounts": "discount_arrivals",
}
PAID_ORDER_INPUTS = ("orders", "profiles", "discounts", "payments")


def paid_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounted orders paid within five minutes, as published by the streaming job."""
    output = _run_job(
        spark, data_dir, paid_orders.stream_paid_orders, *PAID_ORDER_INPUTS
    )
    return _read_published_orders(spark, output)


def paid_orders_live_tables(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return paid orders after replaying all four topics in equal arrival-time intervals.

    Each order is enriched with the profile and discount known when its interval was processed.
    """
    parts = _split_topics_by_arrival(spark, data_dir, deliveries, *PAID_ORDER_INPUTS)
    return _read_published_orders(
        spark, _replay_with_restarts(spark, paid_orders.stream_paid_orders, parts)
    )


def paid_orders_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish paid orders, consume the topic and return the latest version of each order."""
    output = scratch_folder(spark, "stream")
    publish_paid_orders(
        spark, **_get_input_paths(data_dir, *PAID_ORDER_INPUTS), output=output
    )
    paid_orders.stream_paid_order_table(
        spark,
        paid_orders=f"{output}/{PAID_ORDERS_TOPIC}",
        output=output,
        progress=f"{output}/progress",
    ).catch_up()
    return decode_strict(
        paid_orders.paid_order_table(spark, output).read(), ORDER
    ).select(
        "order_id",
        "records",
        *POSITION_COLUMNS,
        "user_id",
        "products",
        "amount",
        F.col("msg_ts").alias("paid_ts"),
    )


def bank_balance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published balance per account, restarting the job halfway through."""
    output = _replay_with_restarts(
        spark, bank.stream_balances, _split_topics_in_half(spark, data_dir, "movements")
    )
    return _read_published_balances(spark, output).select(
        "account", "balance", "balance_text"
    )


def publish_and_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox under four rule-based keys and compute balances without quarantine."""
    output = scratch_folder(spark, "stream")
    publishing.publish_bank_outbox(
        spark,
        outbox=table_path(data_dir, "bank_outbox"),
        output=output,
        keys_by_rule=True,
    )
    consumer = bank.stream_balances(
        spark,
        movements=f"{output}/{publishing.MOVEMENTS_TOPIC}",
        output=output,
        progress=f"{output}/progress",
        quarantine=False,
    )
    consumer.catch_up()
    return _read_published_balances(spark, output).select(
        "account", "balance", "movements"
    )


def bank_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable receipt line for each valid movement."""
    output = _run_job(spark, data_dir, bank.stream_receipts, "movements")
    receipts_df = read_table(spark, f"{output}/{bank.RECEIPTS}", bank.RECEIPT_SCHEMA)
    return receipts_df.select(
        *POSITION_COLUMNS, "user_id", F.col("movement").alias("balance"), "receipt"
    )


def overdraft_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each movement that takes an account into or out of overdraft."""
    output = _run_job(spark, data_dir, bank.stream_overdraft_alerts, "movements")
    return read_table(spark, f"{output}/{bank.ALERTS}", bank.ALERT_SCHEMA)


def hourly_bank_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total inflows and outflows per account and hour."""
    output = _run_job(spark, data_dir, bank.stream_hourly_totals, "movements")
    return bank.hourly_totals_table(spark, output).read()


def account_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session windows of each account's movements, with a 30-minute inactivity gap."""
    output = _run_job(spark, data_dir, bank.stream_sessions, "movements")
    return bank.sessions_table(spark, output).read()


def colour_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published user count per colour."""
    output = _run_job(spark, data_dir, colours.stream_colour_counts, "lines")
    latest_df = changelog_to_table(read_topic(spark, f"{output}/{COUNTS_TOPIC}"))
    return decode_counts(latest_df).select("colour", "users")


def order_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record and product unit counts per fan-out branch and topic partition."""
    output = _run_job(spark, data_dir, orders.stream_order_fanout, "orders")
    value = F.col("msg_value")
    units_by_branch = {
        "expensive": F.size(ORDER.read(F.parse_json(value))["products"]),
        "lists": F.json_array_length(value),
        "products": F.lit(1),
    }
    branch_dfs = {
        branch: read_topic(spark, f"{output}/{branch}").withColumn("units", count)
        for branch, count in units_by_branch.items()
    }
    return (
        union_topics(branch_dfs)
        .groupBy(F.col("topic").alias("branch"), "msg_partition")
        .agg(F.count("*").alias("records"), F.sum("units").alias("product_units"))
    )


def orders_with_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the profile as of its event time, streaming both inputs."""
    output = _run_job(
        spark, data_dir, orders.stream_orders_with_profile, "orders", "profiles"
    )
    location = f"{output}/{orders.PROFILED_ORDERS}"
    return read_table(spark, location, orders.PROFILED_ORDER_SCHEMA).drop("msg_ts")


def product_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per product in one-hour windows that slide every 15 minutes."""
    output = _run_job(spark, data_dir, orders.stream_product_demand, "orders")
    return orders.demand_table(spark, output).read()


def grace_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined orders and payment reports where neither arrived over 24 hours late."""
    output = _run_job(
        spark, data_dir, grace_join.stream_grace_join, "orders", "payments"
    )
    return read_table(spark, f"{output}/{grace_join.PAIRS}", grace_join.PAIR_SCHEMA)


def unpaid_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a timeout for each order with no PAID report within five minutes."""
    output = _run_job(
        spark, data_dir, payments.stream_payment_timeouts, "orders", "payments"
    )
    return read_table(
        spark, f"{output}/{payments.PAYMENT_TIMEOUTS_TOPIC}", payments.TIMEOUT_SCHEMA
    )


def payment_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated payment reports."""
    output = _run_job(spark, data_dir, payments.stream_clean_payments, "payments")
    reports_df = decode_strict(
        read_topic(spark, f"{output}/{payments.CLEAN_PAYMENTS}"), PAYMENT
    )
    return reports_df.select(F.col("msg_key").alias("order_id"), "msg_ts", "status")


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of orders and payments, restarting the job halfway through."""
    output = _replay_with_restarts(
        spark,
        topics.stream_archive,
        _split_topics_in_half(spark, data_dir, "orders", "payments"),
    )
    archive_df = read_table(
        spark, f"{output}/{topics.ARCHIVE_DIR}", topics.ARCHIVE_SCHEMA
    )
    return archive_df.select(
        "topic", *POSITION_COLUMNS, "record_day", "msg_ts", "msg_key", "msg_value"
    )


def profile_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active profiles from the table maintained by the streaming job."""
    output = _run_job(spark, data_dir, profiles.stream_profile_table, "profiles")
    return active_profiles(profiles.get_profile_table(spark, output).read()).drop(
        "msg_ts"
    )


def users_per_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published user count per profile, restarting the job halfway through."""
    output = _replay_with_restarts(
        spark,
        profiles.stream_profile_counts,
        _split_topics_in_half(spark, data_dir, "profiles"),
    )
    latest_df = changelog_to_table(
        read_topic(spark, f"{output}/{profiles.PROFILE_COUNTS_TOPIC}")
    )
    return latest_df.select(
        F.col("msg_key").alias("profile"),
        F.col("msg_value").cast("bigint").alias("users"),
    )


def balance_by_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account and balance totals per profile, from two chained jobs restarted halfway."""
    output = scratch_folder(spark, "stream")
    replay = Replay(
        spark,
        f"{output}/input",
        _split_topics_in_half(spark, data_dir, "movements", "profiles"),
    )
    for _ in replay.deliveries():
        bank.stream_balances(
            spark,
            movements=replay.locations["movements"],
            output=output,
            progress=f"{output}/progress/balances",
        ).catch_up()
        holdings.stream_balance_by_profile(
            spark,
            balances=f"{output}/{BALANCES_TOPIC}",
            profiles=replay.locations["profiles"],
            output=output,
            progress=f"{output}/progress/holdings",
        ).catch_up()
    return holdings.balance_by_profile(spark, output)


def user_discount_changes_stream(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return each user's discount changes, replaying both changelogs by arrival time."""
    parts = _split_topics_by_arrival(
        spark, data_dir, deliveries, "profiles", "discounts"
    )
    output = _replay_with_restarts(spark, profiles.stream_discount_changes, parts)
    return read_topic(spark, f"{output}/{profiles.DISCOUNT_CHANGES_TOPIC}").select(
        F.col("msg_key").alias("user_id"),
        F.col("msg_ts").alias("changed_at"),
        F.inline(
            F.array(F.from_json("msg_value", profiles.DISCOUNT_CHANGE_VALUE_SCHEMA))
        ),
    )


def _get_input_paths(data_dir: str, *inputs: str) -> dict[str, str]:
    return {name: table_path(data_dir, INPUT_TABLES[name]) for name in inputs}


def _read_input_topics(
    spark: SparkSession, data_dir: str, *inputs: str
) -> dict[str, DataFrame]:
    return {
        name: read_topic(spark, path)
        for name, path in _get_input_paths(data_dir, *inputs).items()
    }


def _split_topics_in_half(
    spark: SparkSession, data_dir: str, *inputs: str
) -> dict[str, list[DataFrame]]:
    topic_dfs = _read_input_topics(spark, data_dir, *inputs)
    return {name: split_by_offset(df, 2) for name, df in topic_dfs.items()}


def _split_topics_by_arrival(
    spark: SparkSession, data_dir: str, count: int, *inputs: str
) -> dict[str, list[DataFrame]]:
    """Split each topic into `count` equal intervals of the first topic's arrival-time range."""
    topic_dfs = {
        name: with_arrival_time(df, table_path(data_dir, ARRIVAL_TABLES[name]))
        for name, df in _read_input_topics(spark, data_dir, *inputs).items()
    }
    return split_by_time(topic_dfs, topic_dfs[inputs[0]], count, by="arrived_ts")


def _run_job(
    spark: SparkSession, data_dir: str, define: Callable[..., StreamJob], *inputs: str
) -> str:
    """Run a job to completion on stored topics and return its output directory."""
    output = scratch_folder(spark, "stream")
    input_paths = _get_input_paths(data_dir, *inputs)
    define(spark, **input_paths, output=output, progress=f"{output}/progress").finish()
    return output


def _replay_with_restarts(
    spark: SparkSession,
    define: Callable[..., StreamJob],
    parts: dict[str, list[DataFrame]],
) -> str:
    """Replay `parts`, restarting the job for each delivery, and return its output directory."""
    output = scratch_folder(spark, "stream")
    replay = Replay(spark, f"{output}/input", parts)
    for _ in replay.deliveries():
        define(
            spark, **replay.locations, output=output, progress=f"{output}/progress"
        ).catch_up()
    return output


def _read_published_orders(spark: SparkSession, output: str) -> DataFrame:
    return decode_paid_orders(
        read_table(spark, f"{output}/{PAID_ORDERS_TOPIC}", PAID_ORDER_SCHEMA)
    )


def _read_published_balances(spark: SparkSession, output: str) -> DataFrame:
    updates_df = read_table(
        spark, f"{output}/{BALANCES_TOPIC}", bank.BALANCE_UPDATE_SCHEMA
    )
    return decode_balances(changelog_to_table(updates_df))
