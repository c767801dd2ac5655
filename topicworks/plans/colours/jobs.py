"""Jobs that rebuild the colour topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicworks.envelope import alias_position_columns
from topicworks.operators.records import (
    with_update_positions,
    to_text_record,
    with_positions,
)
from topicworks.plans.colours.counts import count_updates, users_per_colour
from topicworks.plans.colours.lines import (
    BLOCKLIST,
    choices_to_records,
    parse_lines,
    records_to_choices,
    drop_blocked_colours,
)
from topicworks.sources.stored import write_version
from topicworks.sources.topics import read_topic

CHOICES_TOPIC = "colours-by-user"
COUNTS_TOPIC = "colour-counts"


def rekey_colour_lines(
    spark: SparkSession, *, lines: str, output: str, blocklist: Sequence[str] = ()
) -> DataFrame:
    """Write the parsed lines, keyed by user, to `<output>/colours-by-user`."""
    choices = drop_blocked_colours(parse_lines(read_topic(spark, lines)), blocklist)
    return write_version(choices_to_records(choices), f"{output}/{CHOICES_TOPIC}")


def backfill_colour_counts(
    spark: SparkSession,
    *,
    lines: str,
    output: str,
    blocklist: Sequence[str] = BLOCKLIST,
) -> DataFrame:
    """Rebuild `<output>/colour-counts`, by way of the topic of parsed lines."""
    rekeyed = rekey_colour_lines(spark, lines=lines, output=output, blocklist=blocklist)
    choices = records_to_choices(rekeyed)
    as_of = choices.agg(F.max("msg_ts")).scalar().alias("msg_ts")
    records = users_per_colour(choices).select(
        *to_text_record("colour", "users"), as_of
    )
    return write_version(with_update_positions(records), f"{output}/{COUNTS_TOPIC}")


def build_colour_changelog(
    spark: SparkSession, *, lines: str, output: str
) -> DataFrame:
    """Write the changelog of colour counts to `<output>/colour-count-updates`."""
    records = count_updates(parse_lines(read_topic(spark, lines))).select(
        *to_text_record("colour", "users"),
        "msg_ts",
        *alias_position_columns("source"),
        "delta",
        "user_id",
    )
    updates = with_positions(
        records, ["msg_ts", "source_partition", "source_offset", "delta"]
    )
    return write_version(updates, f"{output}/colour-count-updates")


def decode_counts(records: DataFrame) -> DataFrame:
    """Add `colour` and `users` to records from a colour count topic."""
    return records.withColumns(
        {"colour": F.col("msg_key"), "users": F.col("msg_value").cast("bigint")}
    )
