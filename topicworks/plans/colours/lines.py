"""Parse favourite colours from unkeyed text lines in `user,colour` format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicworks.envelope import POSITION_COLUMNS
from topicworks.functions.text import has_second_field, line_field

# Colour values to reject (case-sensitive).
BLOCKLIST = ("BlueG", "AnotherValue")


def parse_lines(records: DataFrame, blocklist: Sequence[str] = ()) -> DataFrame:
    """Parse each line that has a second field into a lowercase `user_id` and `colour`.

    Whitespace is not trimmed and extra fields are ignored. The blocklist is applied to the raw
    colour value, before lowercasing.
    """
    line = F.col("msg_value")
    user = line_field(line, 0)
    colour = line_field(line, 1)
    return records.where(has_second_field(line) & ~colour.isin(*blocklist)).select(
        *POSITION_COLUMNS,
        "msg_ts",
        F.lower(user).alias("user_id"),
        F.lower(colour).alias("colour")
    )


def drop_blocked_colours(choices: DataFrame, blocklist: Sequence[str]) -> DataFrame:
    """Drop blocklisted colours. Parsed colours are lowercase, so only lowercase entries match."""
    return choices.where(~F.col("colour").isin(*blocklist))


def choices_to_records(choices: DataFrame) -> DataFrame:
    """Convert choices to a colour changelog keyed by user, preserving positions and timestamps."""
    return choices.withColumnsRenamed({"user_id": "msg_key", "colour": "msg_value"})


def records_to_choices(records: DataFrame) -> DataFrame:
    """Convert changelog records to choices; the inverse of `choices_to_records`."""
    return records.withColumnsRenamed({"msg_key": "user_id", "msg_value": "colour"})
