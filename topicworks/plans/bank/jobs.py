"""Batch jobs that store movements and balances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    alias_position_columns,
)
from topicworks.operators.decode import decode_lenient, decode_strict, split_invalid
from topicworks.operators.records import (
    with_update_positions,
    to_text_record,
    with_positions,
)
from topicworks.operators.tables import sum_by
from topicworks.payloads import MOVEMENT
from topicworks.plans.bank.activity import build_daily_sketches
from topicworks.plans.bank.balances import (
    BALANCE_SCHEMA,
    account_balances,
    diff_balances,
    running_balances,
)
from topicworks.plans.bank.corrections import repair_records
from topicworks.plans.bank.movements import as_movements, valid_movements
from topicworks.sources.scratch import materialize
from topicworks.sources.stored import BatchLog, MergedTable, write_version
from topicworks.sources.topics import read_topic

BALANCES_TOPIC = "aggregated-balances"
QUARANTINE = "quarantine"

TABLE_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_ts timestamp, account string, user_id string, "
    "movement double, booked_at timestamp_ntz, booking_day date"
)


def validate_movements(spark: SparkSession, *, movements: str) -> int:
    """Validate a topic and return its record count, failing on any invalid movement."""
    return decode_strict(read_topic(spark, movements), MOVEMENT).count()


def backfill_balances(spark: SparkSession, *, movements: str, output: str) -> DataFrame:
    """Rebuild `<output>/aggregated-balances`; invalid records go to `<output>/quarantine`."""
    # Each invalid record forms its own group, so a single scan of the topic produces both outputs.
    decoded = decode_lenient(read_topic(spark, movements), MOVEMENT).withColumns(
        {
            "account": F.col("msg_key"),
            "invalid": F.when(~F.col("is_valid"), F.struct(*ENVELOPE_COLUMNS)),
        }
    )
    aggregated = materialize(
        account_balances(decoded, "invalid", msg_ts=F.max("msg_ts"))
    )
    invalid = aggregated.where(F.isnotnull("invalid")).select("invalid.*")
    write_version(invalid, f"{output}/{QUARANTINE}")

    balances = aggregated.where(F.isnull("invalid") & F.isnotnull("account"))
    records = balances.select(
        *to_text_record("account", "balance"), "msg_ts", "movements"
    )
    return write_version(with_update_positions(records), f"{output}/{BALANCES_TOPIC}")


def build_balance_changelog(
    spark: SparkSession, *, movements: str, output: str
) -> DataFrame:
    """Write the running balance after each movement to `<output>/balance-updates`."""
    records = running_balances(valid_movements(read_topic(spark, movements))).select(
        *to_text_record("account", "balance"),
        "msg_ts",
        *alias_position_columns("source"),
        "movement",
        "seq",
    )
    updates = with_positions(records, ["source_offset", "source_partition"])
    return write_version(updates, f"{output}/balance-updates")


def decode_balances(records: DataFrame) -> DataFrame:
    """Add `account`, `balance` and `balance_text` to records from a balance topic."""
    raw_value = F.col("msg_value")
    return records.withColumns(
        {
            "account": F.col("msg_key"),
            "balance": raw_value.cast("double"),
            "balance_text": raw_value,
        }
    )


def load_movements(spark: SparkSession, *, movements: str, output: str) -> DataFrame:
    """Append new records to `<output>/movements`, partitioned by booking day.

    Invalid records go to `<output>/quarantine`.
    """
    table = BatchLog(
        spark, f"{output}/movements", TABLE_SCHEMA, partition_by=["booking_day"]
    )
    quarantine = BatchLog(spark, f"{output}/{QUARANTINE}", ENVELOPE_SCHEMA)
    new_records = quarantine.unseen(
        table.unseen(read_topic(spark, movements), POSITION_COLUMNS), POSITION_COLUMNS
    )
    if not new_records.isEmpty():
        with split_invalid(new_records, MOVEMENT) as (valid, invalid):
            quarantine.append(invalid, quarantine.next_batch_id())
            new_movements = as_movements(valid).withColumn(
                "booking_day", F.to_date("booked_at")
            )
            table.append(new_movements, table.next_batch_id())
    return table.read()


def balance_table(spark: SparkSession, location: str) -> MergedTable:
    """Return the balance table stored at `location`."""
    return MergedTable(spark, location, BALANCE_SCHEMA, sum_by("account"))


def merge_into_balances(
    table: MergedTable, records: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch into the balance table and return the diff. Idempotent per `batch_id`."""
    table.apply(account_balances(valid_movements(records)), batch_id)
    return diff_balances(table.read(before=batch_id), table.read(before=batch_id + 1))


def merge_balances(
    spark: SparkSession, *, movements: str, table: str, batch_id: int
) -> DataFrame:
    """Merge a batch of movements into a stored balance table. Idempotent per `batch_id`."""
    return merge_into_balances(
        balance_table(spark, table), read_topic(spark, movements), batch_id
    )


def build_activity_sketches(
    spark: SparkSession, *, movements: str, output: str
) -> DataFrame:
    """Write one mergeable sketch of active accounts per day to `<output>/activity-sketches`."""
    sketches = build_daily_sketches(valid_movements(read_topic(spark, movements)))
    return write_version(sketches, f"{output}/activity-sketches")


def repair_movements(spark: SparkSession, *, movements: str, output: str) -> DataFrame:
    """Repair invalid but unambiguous movements and append them to `<output>/repaired-records`.

    `movements` may be the topic or a quarantine. The result can be merged into the balances.
    """
    repaired = repair_records(read_topic(spark, movements))
    table = BatchLog(spark, f"{output}/repaired-records", repaired.schema)
    table.append_unseen(repaired.hint("rebalance"), POSITION_COLUMNS)
    return table.read()
