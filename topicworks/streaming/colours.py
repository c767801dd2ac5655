"""Streaming count of users per favourite colour, computed from a stream of text lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicworks.envelope import ENVELOPE_SCHEMA, TIME_ORDER
from topicworks.plans.colours.jobs import CHOICES_TOPIC, COUNTS_TOPIC
from topicworks.plans.colours.lines import (
    BLOCKLIST,
    choices_to_records,
    parse_lines,
    drop_blocked_colours,
)
from topicworks.sources.stored import BatchLog
from topicworks.sources.topics import stream_topic
from topicworks.streaming.job import StreamJob, foreach_batch
from topicworks.streaming.members import make_member_counter


def stream_colour_counts(
    spark: SparkSession,
    *,
    lines: str,
    output: str,
    progress: str,
    blocklist: Sequence[str] = BLOCKLIST,
) -> StreamJob:
    """Keep the number of users of each colour current in the changelog `<output>/colour-counts`.

    Parsed lines go to `<output>/colours-by-user`. A change takes one from the user's old colour
    and adds one to the new. A line that arrives after a newer one of its user changes nothing.
    """
    choices = drop_blocked_colours(parse_lines(stream_topic(spark, lines)), blocklist)
    choices_log = BatchLog(spark, f"{output}/{CHOICES_TOPIC}", ENVELOPE_SCHEMA)
    update_counts = make_member_counter(
        spark, f"{output}/{COUNTS_TOPIC}", progress, TIME_ORDER
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        choices_log.append(choices_to_records(batch_df), batch_id)
        update_counts(choices_log.read([batch_id]), batch_id)

    return StreamJob(spark, progress, {"count": foreach_batch(choices, process_batch)})
