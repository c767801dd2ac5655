"""Publish movements from the outbox table to the banking-records topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.functions.clock import from_utc_ntz
from topicworks.operators.records import first_match
from topicworks.payloads import MOVEMENT
from topicworks.sources.outbox import publish
from topicworks.sources.stored import read_table

OUTBOX_SCHEMA = "txn_id bigint, user_id string, balance float, txn_time timestamp_ntz"
MOVEMENTS_TOPIC = "banking-records"


def key_by_rule(txn_id: Column) -> Column:
    """Choose one of four record keys based on whether `txn_id` is divisible by 2 and by 3."""
    is_even = txn_id % 2 == 0
    is_multiple_of_3 = txn_id % 3 == 0
    rules = [
        (is_even & is_multiple_of_3, "by_six"),
        (is_even, "by_two"),
        (is_multiple_of_3, "by_three"),
    ]
    return first_match(rules, "other")


def publish_movements(
    outbox: DataFrame, topic: str, *, keys_by_rule: bool = False
) -> DataFrame:
    """Publish outbox rows keyed by user or by `key_by_rule`, using `txn_id` as the offset."""
    movements = outbox.select(
        "txn_id",
        (key_by_rule(F.col("txn_id")) if keys_by_rule else F.col("user_id")).alias(
            "user_id"
        ),
        F.col("balance").cast("double").alias("movement"),
        F.col("txn_time").alias("booked_at"),
    )
    msg_ts = from_utc_ntz("booked_at")
    return publish(
        movements, MOVEMENT, topic, sequence="txn_id", key=F.col("user_id"), time=msg_ts
    )


def publish_bank_outbox(
    spark: SparkSession, *, outbox: str, output: str, keys_by_rule: bool = False
) -> DataFrame:
    """Add the movements not yet published to `<output>/banking-records`."""
    outbox_df = read_table(spark, outbox, OUTBOX_SCHEMA)
    return publish_movements(
        outbox_df, f"{output}/{MOVEMENTS_TOPIC}", keys_by_rule=keys_by_rule
    )
