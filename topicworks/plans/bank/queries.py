"""Account queries over a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS, source_position_columns
from topicworks.operators.decode import decode_strict, extract_number
from topicworks.payloads import MOVEMENT
from topicworks.plans.bank import activity, balances, corrections, jobs, publishing
from topicworks.plans.bank.movements import valid_movements, validation_report
from topicworks.plans.bank.segmentation import segment_accounts
from topicworks.sources.scratch import scratch_folder
from topicworks.sources.stored import read_table
from topicworks.sources.topics import table_path, load_topic

INCREMENT_START = datetime(2025, 3, 24, tzinfo=UTC)


def assign_keys_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate outbox movements and key each by the first rule that its `txn_id` matches."""
    outbox = read_table(
        spark, table_path(data_dir, "bank_outbox"), publishing.OUTBOX_SCHEMA
    )
    key = publishing.key_by_rule(F.col("txn_id")).alias("msg_key")
    return outbox.dropDuplicates(["txn_id"]).select(
        "txn_id", key, "user_id", "txn_time"
    )


def publish_bank_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox as keyed JSON records and return them with their decoded payloads."""
    records = publishing.publish_bank_outbox(
        spark,
        outbox=table_path(data_dir, "bank_outbox"),
        output=scratch_folder(spark, "bank"),
    )
    return decode_strict(records, MOVEMENT).select(
        F.col("msg_offset").alias("txn_id"),
        "msg_key",
        "msg_value",
        "msg_ts",
        *POSITION_COLUMNS,
        F.col("user_id").alias("payload_user"),
        F.col("movement").alias("payload_balance"),
        F.col("booked_at").alias("payload_time"),
    )


def bank_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset at which a strict consumer fails in each partition, and the error."""
    return validation_report(load_topic(spark, data_dir, "bank_topic"))


def extract_balance_field(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Extract the numeric `balance` field from each payload, or report why extraction failed."""
    records = load_topic(spark, data_dir, "bank_topic")
    extracted = extract_number(records, "balance", strict=strict)
    return extracted.select(*POSITION_COLUMNS, "msg_key", "balance", "problem")


def bank_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed movements table twice and return it. The second load is a no-op."""
    locations = _job_locations(spark, data_dir)
    jobs.load_movements(spark, **locations)
    return jobs.load_movements(spark, **locations)


def bank_balance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return each account's published balance."""
    records = jobs.backfill_balances(spark, **_job_locations(spark, data_dir))
    return jobs.decode_balances(records).select(
        "account", "balance", "movements", "balance_text"
    )


def running_balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balance changelog and read back each movement with its running balance."""
    records = jobs.build_balance_changelog(spark, **_job_locations(spark, data_dir))
    return jobs.decode_balances(records).select(
        *source_position_columns(), "account", "movement", "seq", "balance"
    )


def balance_incremental_merge(
    spark: SparkSession, data_dir: str, increment_start: datetime = INCREMENT_START
) -> DataFrame:
    """Merge movements from `increment_start` onward into the stored balances and return the diff.

    The increment is submitted twice to simulate a scheduler retry, but is applied only once.
    """
    records = load_topic(spark, data_dir, "bank_topic")
    is_new = F.col("msg_ts") >= increment_start
    table = jobs.balance_table(spark, scratch_folder(spark, "balances"))
    jobs.merge_into_balances(table, records.where(~is_new), batch_id=0)
    jobs.merge_into_balances(table, records.where(is_new), batch_id=1)
    return jobs.merge_into_balances(table, records.where(is_new), batch_id=1)


def daily_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening balance, credits, debits and closing balance per account and booking day."""
    return balances.daily_statements(_read_movements(spark, data_dir))


def restated_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustments that backdated movements made to closed daily statements."""
    return corrections.restatements(_read_movements(spark, data_dir))


def resend_balance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accounts with duplicate records and the impact on their balances."""
    return corrections.measure_duplicate_impact(
        load_topic(spark, data_dir, "bank_topic")
    )


def repaired_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and repaired values of invalid but unambiguous movements."""
    return jobs.repair_movements(spark, **_job_locations(spark, data_dir))


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which an account's running balance stayed negative."""
    return balances.find_overdraft_episodes(_read_movements(spark, data_dir))


def balance_with_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's balance, declining any debit that would overdraw it."""
    return balances.balances_with_declines(_read_movements(spark, data_dir))


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active accounts from stored daily sketches."""
    sketches = jobs.build_activity_sketches(spark, **_job_locations(spark, data_dir))
    return activity.estimate_active_accounts(sketches)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a movement's record key and payload user, with group totals."""
    return activity.group_linked_accounts(_read_movements(spark, data_dir))


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Return each account's usage features and its k-means segment."""
    return segment_accounts(_read_movements(spark, data_dir), segments)


def _read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_movements(load_topic(spark, data_dir, "bank_topic"))


def _job_locations(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        "movements": table_path(data_dir, "bank_topic"),
        "output": scratch_folder(spark, "bank"),
    }
