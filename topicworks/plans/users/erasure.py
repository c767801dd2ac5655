"""Erase users from stored topics. All other records keep their partition, offset and content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import ENVELOPE_COLUMNS
from topicworks.functions.text import has_second_field, line_field
from topicworks.operators.decode import decode_lenient, decode_valid
from topicworks.operators.lookup import lookup_join
from topicworks.payloads import MOVEMENT, ORDER, PAYMENT
from topicworks.sources.scratch import materialize
from topicworks.sources.stored import read_table, write_version
from topicworks.sources.topics import read_topic, union_topics


def erase_users(
    spark: SparkSession,
    *,
    users: str,
    profiles: str,
    movements: str,
    orders: str,
    payments: str,
    lines: str,
    output: str,
) -> DataFrame:
    """Copy five topics to `<output>/<topic>`, excluding every `user_id` in the `users` table.

    A record is dropped if its key or valid payload references one of these users, as are payment
    reports for their orders. Invalid payloads are not inspected. The sources are not modified.
    """
    users_to_erase = materialize(
        read_table(spark, users, "user_id string").dropna().distinct()
    )
    order_records = read_topic(spark, orders)
    line = F.col("msg_value")
    colour_records = read_topic(spark, lines).withColumn(
        "author", F.when(has_second_field(line), F.lower(line_field(line, 0)))
    )
    payment_records = decode_lenient(read_topic(spark, payments), PAYMENT)
    movement_records = decode_lenient(read_topic(spark, movements), MOVEMENT)
    order_ids_to_erase = _get_user_order_ids(order_records, users_to_erase)
    filtered_topics = {
        "profile_topic": _exclude_matching_records(
            read_topic(spark, profiles), users_to_erase, "msg_key"
        ),
        "bank_topic": _exclude_matching_records(
            movement_records, users_to_erase, "msg_key", "user_id"
        ),
        "order_topic": _exclude_matching_records(
            decode_lenient(order_records, ORDER), users_to_erase, "msg_key", "user_id"
        ),
        "payment_topic": _exclude_matching_records(
            payment_records, order_ids_to_erase, "msg_key", "payload_order_id"
        ),
        "colour_topic": _exclude_matching_records(
            colour_records, users_to_erase.select(F.lower("user_id")), "author"
        ),
    }
    return union_topics(
        {
            name: write_version(records, f"{output}/{name}")
            for name, records in filtered_topics.items()
        }
    )


def _get_user_order_ids(records: DataFrame, users: DataFrame) -> DataFrame:
    referenced_user_id = F.explode(
        F.array_distinct(F.array("msg_key", "user_id"))
    ).alias("user_id")
    order_user_pairs = decode_valid(records, ORDER).select(
        "order_id", referenced_user_id
    )
    matched_orders = lookup_join(order_user_pairs, users, "user_id", "left_semi")
    return materialize(matched_orders.select("order_id").distinct())


def _exclude_matching_records(
    records: DataFrame, excluded_ids: DataFrame, *columns: str
) -> DataFrame:
    """Drop records that match `excluded_ids` on any of `columns`, with one anti join per column."""
    for column in columns:
        records = lookup_join(records, excluded_ids.toDF(column), column, "left_anti")
    return records.select(*ENVELOPE_COLUMNS)
