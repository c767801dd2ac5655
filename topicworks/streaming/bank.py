"""Streaming jobs over account movements."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_SCHEMA, LOG_ORDER
from topicworks.functions.clock import HOUR, period_start
from topicworks.operators.decode import decode_strict, decode_valid, split_invalid
from topicworks.operators.sessions import merge_sessions
from topicworks.operators.tables import latest_by_key, sum_by
from topicworks.payloads import MOVEMENT
from topicworks.plans.bank.balances import (
    account_balances,
    resume_running_balances,
    overdraft_alerts,
    turnover,
)
from topicworks.plans.bank.jobs import BALANCES_TOPIC, QUARANTINE
from topicworks.plans.bank.movements import as_movements, with_receipt, valid_movements
from topicworks.sources.scratch import cached
from topicworks.sources.stored import BatchLog, MergedTable
from topicworks.sources.topics import stream_table, stream_topic
from topicworks.streaming.job import StreamJob, foreach_batch
from topicworks.streaming.sinks import (
    write_to_changelog,
    write_to_parquet,
    merge_into_table,
)

RECEIPTS = "receipts"
RECEIPT_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_ts timestamp, account string, user_id string, "
    "movement double, receipt string"
)
BALANCE_UPDATE_SCHEMA = f"{ENVELOPE_SCHEMA}, movements bigint"
ALERTS = "overdraft-alerts"
ALERT_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_ts timestamp, account string, alert string, "
    "balance double"
)
HOURLY_SCHEMA = "account string, hour_start timestamp, movements bigint, credits double, debits double"
SESSION_SCHEMA = "account string, first_ts timestamp, last_ts timestamp, movements bigint, net double"
SESSION_GAP = timedelta(minutes=30)

_CLOSING_BALANCE_SCHEMA = (
    "account string, balance double, batch_id int, msg_offset bigint, msg_partition int"
)


def stream_balances(
    spark: SparkSession,
    *,
    movements: str,
    output: str,
    progress: str,
    quarantine: bool = True,
) -> StreamJob:
    """Keep every account's balance current in the changelog `<output>/aggregated-balances`.

    Each valid record gets a line in `<output>/receipts`, and the totals are taken from there, so
    a payload is decoded once. An invalid record goes to `<output>/quarantine` or, with the
    quarantine off, stops the job before anything of its batch is published.
    """
    receipt_log = BatchLog(spark, f"{output}/{RECEIPTS}", RECEIPT_SCHEMA)
    quarantine_log = BatchLog(spark, f"{output}/{QUARANTINE}", ENVELOPE_SCHEMA)

    def ingest_or_quarantine(batch_df: DataFrame, batch_id: int) -> None:
        with split_invalid(batch_df, MOVEMENT) as (valid_df, invalid_df):
            quarantine_log.append(invalid_df, batch_id)
            receipt_log.append(with_receipt(as_movements(valid_df)), batch_id)

    def ingest_or_fail(batch_df: DataFrame, batch_id: int) -> None:
        receipt_log.append(
            with_receipt(as_movements(decode_strict(batch_df, MOVEMENT))), batch_id
        )

    receipts = stream_table(spark, receipt_log.folder.location, RECEIPT_SCHEMA)
    balances = account_balances(
        receipts.where(F.col("account").isNotNull()), as_of=F.max("msg_ts")
    )
    ingest_batch = ingest_or_quarantine if quarantine else ingest_or_fail
    stages = {
        "receive": foreach_batch(stream_topic(spark, movements), ingest_batch),
        "total": write_to_changelog(
            balances,
            f"{output}/{BALANCES_TOPIC}",
            key="account",
            value="balance",
            time="as_of",
        ),
    }
    return StreamJob(spark, progress, stages)


def stream_receipts(
    spark: SparkSession, *, movements: str, output: str, progress: str
) -> StreamJob:
    """Write a human-readable receipt for each valid movement to `<output>/receipts`."""
    receipts = with_receipt(
        as_movements(decode_valid(stream_topic(spark, movements), MOVEMENT))
    )
    writer = write_to_parquet(receipts.drop("booked_at"), f"{output}/{RECEIPTS}")
    return StreamJob(spark, progress, {"receipts": writer})


def stream_overdraft_alerts(
    spark: SparkSession, *, movements: str, output: str, progress: str
) -> StreamJob:
    """Append to `<output>/overdraft-alerts` whenever a balance drops below zero or recovers.

    Each micro-batch is taken in log order, from the balances that the one before left. An account
    whose records lie in several partitions is therefore in log order only if they arrive so.
    """
    alert_log = BatchLog(spark, f"{output}/{ALERTS}", ALERT_SCHEMA)
    keep_latest = partial(latest_by_key, key="account", order=["batch_id", *LOG_ORDER])
    closing_balances = MergedTable(
        spark,
        f"{progress}/balances",
        _CLOSING_BALANCE_SCHEMA,
        keep_latest,
        key="account",
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_movements = valid_movements(batch_df).drop("user_id", "booked_at")
        with cached(new_movements):
            running_balances = resume_running_balances(
                new_movements, closing_balances.look_up(new_movements, before=batch_id)
            )
            with cached(running_balances) as balances:
                alert_log.append(overdraft_alerts(balances), batch_id)
                closing_balances.apply(
                    balances.withColumn("batch_id", F.lit(batch_id)), batch_id
                )

    writer = foreach_batch(stream_topic(spark, movements), write_alerts)
    return StreamJob(spark, progress, {"alert": writer})


def hourly_totals_table(spark: SparkSession, output: str) -> MergedTable:
    """Return the table maintained by `stream_hourly_totals`."""
    merge = sum_by("account", "hour_start")
    return MergedTable(spark, f"{output}/hourly-totals", HOURLY_SCHEMA, merge)


def stream_hourly_totals(
    spark: SparkSession, *, movements: str, output: str, progress: str
) -> StreamJob:
    """Sum hourly credits and debits per account in `<output>/hourly-totals`, including late data."""
    hourly_movements = valid_movements(stream_topic(spark, movements)).select(
        "account", period_start("msg_ts", HOUR).alias("hour_start"), "movement"
    )
    aggregate_batch = partial(turnover, groups=["account", "hour_start"])
    writer = merge_into_table(
        hourly_movements, hourly_totals_table(spark, output), aggregate_batch
    )
    return StreamJob(spark, progress, {"total": writer})


def sessions_table(
    spark: SparkSession, output: str, gap: timedelta = SESSION_GAP
) -> MergedTable:
    """Return the table maintained by `stream_sessions`."""
    merge = partial(merge_sessions, key="account", gap=gap, sums=["movements", "net"])
    return MergedTable(spark, f"{output}/sessions", SESSION_SCHEMA, merge)


def stream_sessions(
    spark: SparkSession,
    *,
    movements: str,
    output: str,
    progress: str,
    gap: timedelta = SESSION_GAP,
) -> StreamJob:
    """Maintain session windows per account, including open sessions, in `<output>/sessions`.

    A late-arriving movement can extend an existing session or merge two sessions.
    """
    event_sessions = valid_movements(stream_topic(spark, movements)).select(
        "account",
        F.col("msg_ts").alias("first_ts"),
        F.col("msg_ts").alias("last_ts"),
        F.lit(1).alias("movements"),
        F.col("movement").alias("net"),
    )
    writer = merge_into_table(event_sessions, sessions_table(spark, output, gap))
    return StreamJob(spark, progress, {"merge": writer})
