"""Jobs that persist the results of topic checks."""

from pyspark.sql import DataFrame, SparkSession

from topicworks.envelope import POSITION_COLUMNS
from topicworks.payloads import DISCOUNT, MOVEMENT, ORDER, PAYMENT
from topicworks.plans.topics.payload_checks import find_dead_letters
from topicworks.sources.stored import BatchLog
from topicworks.sources.topics import read_topic, union_topics


def collect_dead_letters(
    spark: SparkSession,
    *,
    movements: str,
    orders: str,
    payments: str,
    discounts: str,
    output: str,
) -> DataFrame:
    """Idempotently append rejected records from the JSON topics to `<output>/dead-letters`."""
    dead_letters = union_topics(
        {
            "bank_topic": find_dead_letters(read_topic(spark, movements), MOVEMENT),
            "order_topic": find_dead_letters(read_topic(spark, orders), ORDER),
            "payment_topic": find_dead_letters(read_topic(spark, payments), PAYMENT),
            "discount_topic": find_dead_letters(
                read_topic(spark, discounts), DISCOUNT, null_deletes=True
            ),
        }
    )
    dead_letter_log = BatchLog(
        spark, f"{output}/dead-letters", dead_letters.schema, partition_by=["topic"]
    )
    dead_letter_log.append_unseen(dead_letters, ["topic", *POSITION_COLUMNS])
    return dead_letter_log.read()
